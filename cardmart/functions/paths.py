"""Extract metadata from statement paths of the form ``<account>/Fatura_<due date>.csv``."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import expr, regexp_extract, substring_index

from cardmart.schema import STATEMENT_PATTERN

_DUE_DATE_PATTERN = r"\AFatura_((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2})\.csv\z"
_WILDCARDS = {"*": ".*", "?": "."}


def _extract_file_name(path: str) -> Column:
    return substring_index(path, "/", -1)


def extract_account(path: str = "arquivo_origem") -> Column:
    """Return the part of the path before the last slash, or an empty string if it has no slash."""
    return expr(
        f"left({path}, length({path}) - length(substring_index({path}, '/', -1)) - 1)"
    )


def extract_due_date(path: str = "arquivo_origem") -> Column:
    """Parse the due date from the file name; null for non-matching names and invalid dates."""
    return regexp_extract(_extract_file_name(path), _DUE_DATE_PATTERN, 1).try_cast(
        "date"
    )


def file_name_matches(
    pattern: str = STATEMENT_PATTERN, path: str = "arquivo_origem"
) -> Column:
    """Check whether the file name matches a case-sensitive glob with ``*`` and ``?`` wildcards."""
    regex = "".join(
        _WILDCARDS.get(character) or re.escape(character) for character in pattern
    )
    return _extract_file_name(path).rlike(rf"(?s)\A{regex}\z")
