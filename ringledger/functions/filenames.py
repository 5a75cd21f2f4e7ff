"""Column expressions that identify a file's type and account from its name."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_substr, substring_index


def file_name(path: Column | str) -> Column:
    """Return the basename of a path."""
    return substring_index(path, "/", -1)


@dataclass(frozen=True)
class FilePattern:
    """A case-sensitive filename prefix and suffix pattern. Directories are ignored."""

    prefix: str = ""
    suffix: str = ""

    def matches(self, path: Column) -> Column:
        return path.endswith(self.suffix) & file_name(path).startswith(self.prefix)


CARRIER_REPORTS = FilePattern(suffix=".tab.gz")
WORKBOOKS = FilePattern(suffix=".xlsx")
MESSAGE_WORKBOOKS = FilePattern("messages", ".xlsx")
CLIENT_WORKBOOKS = FilePattern("directory", ".xlsx")
HISTORY_EXPORTS = FilePattern(suffix=".csv")
PRACTICE_LOOKUPS = FilePattern("practices", ".json")
TOLL_LOOKUPS = FilePattern("tolls", ".json")


def _extract_filename_number(path: Column | str, pattern: str) -> Column:
    return regexp_substr(file_name(path), lit(pattern)).cast("bigint")


def report_account(path: Column | str) -> Column:
    """The account in a carrier report's name, such as 4100 in ``4100 - daily calls.tab.gz``."""
    return _extract_filename_number(path, "[0-9]{4,5}(?= - )")


def workbook_account(path: Column | str) -> Column:
    """Extract a message workbook's account, such as 4100 from ``messages_4100.xlsx``."""
    return _extract_filename_number(path, r"(?<=_)[0-9]{1,18}(?=\.)")
