"""Build and parse Hive-style partition directory names (`column=value`) as Spark writes them."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Partition value used in directory names for nulls and empty strings.
DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Regex matching the characters that are escaped as %XX in directory names.
ESCAPED_CHARACTERS = r"""[\x00-\x1F\x7F"#%'*/:=?\\{\[\]^]"""


def unescape(text: str) -> Column:
    """Decode %XX escape sequences in a single pass, leaving any other % unchanged."""
    return F.expr(f"""
        if(NOT contains({text}, '%'), {text}, array_join(transform(
            split({text}, '(?=%[0-9A-Fa-f]{{2}})'),
            piece -> if(
                piece RLIKE '^%[0-9A-Fa-f]{{2}}',
                concat(chr(int(conv(substr(piece, 2, 2), 16, 10))), substr(piece, 4)),
                piece)), ''))""")


def partition_column_name(dir_name: str) -> Column:
    """Extract the partition column name from a directory name such as `city=a%2Fb`."""
    return unescape(f"substring_index({dir_name}, '=', 1)")


def partition_column_value(dir_name: str) -> Column:
    """Extract the partition value as a string, or null for the default partition."""
    return unescape(
        f"nullif(substr({dir_name}, instr({dir_name}, '=') + 1), '{DEFAULT_PARTITION}')"
    )


def stored_value(column: str) -> Column:
    """Cast a column to its string partition value, or null if it maps to the default partition."""
    return F.expr(_partition_value_sql(column))


def partition_path(columns: Sequence[str]) -> Column:
    """Build each row's relative partition path for a table partitioned by `columns`."""
    segments = []
    for column in columns:
        value = F.coalesce(
            _escape_column(_partition_value_sql(column)), F.lit(DEFAULT_PARTITION)
        )
        segments.append(F.concat(F.lit(f"{escape(column)}="), value))
    return F.concat_ws("/", *segments)


def folder_name(column: str, value: str | None) -> str:
    """Build one `partition_path` segment from a `stored_value`, for Python code on executors."""
    return f"{escape(column)}={DEFAULT_PARTITION if value is None else escape(value)}"


def escape(text: str) -> str:
    return re.sub(ESCAPED_CHARACTERS, lambda match: f"%{ord(match[0]):02X}", text)


def _partition_value_sql(column: str) -> str:
    return f"nullif(nullif(string(`{column}`), ''), '{DEFAULT_PARTITION}')"


def _escape_column(text: str) -> Column:
    pattern = ESCAPED_CHARACTERS.replace("\\", "\\\\").replace("'", "\\'")
    return F.expr(f"""
        array_join(transform(
            split({text}, '(?={pattern})'),
            piece -> if(
                piece RLIKE '^{pattern}',
                concat(format_string('%%%02X', ascii(piece)), substr(piece, 2)),
                piece)), '')""")
