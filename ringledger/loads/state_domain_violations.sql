SELECT file_path, sheet_name, row_no, acct, call_date, statecheck
FROM {{clean_messages}}
-- Postal codes of the 50 US states, the District of Columbia and the territories.
WHERE NOT list_contains(string_split(
    'AK AL AR AS AZ CA CO CT DC DE FL GA GU HI IA ID IL IN KS KY LA MA MD ME MI MN MO MP MS '
    || 'MT NC ND NE NH NJ NM NV NY OH OK OR PA PR RI SC SD TN TX UM UT VA VI VT WA WI WV WY',
    ' '), statecheck)
