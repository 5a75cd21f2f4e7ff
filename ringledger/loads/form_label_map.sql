SELECT label, first(af_prac_id ORDER BY first_row DESC) AS practice_id
FROM (
    SELECT
        af_prac_id, first(lead_email_form ORDER BY row_no DESC) AS label, min(row_no) AS first_row
    FROM practice_sheet
    WHERE af_prac_id IS NOT NULL AND lead_email_form IS NOT NULL
    GROUP BY af_prac_id
)
GROUP BY label
