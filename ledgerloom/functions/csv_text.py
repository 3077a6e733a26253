"""CSV text built from column expressions, in the common quoting dialect.

Fields are separated by commas, or by another single character. A field
holding the separator, the quote character (a double quote unless another is
given), CR or LF is enclosed in quote characters with each inner one doubled;
any other field is written bare, spaces kept.
A null is an empty field, or the text given for missing values. Numbers are
rendered by casting to text: integers as digits, decimals in plain notation
with all of their scale. Everything stays inside Spark's generated code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def csv_field(col: Column | str, separator: str = ",", missing: str = "", quote: str = '"') -> Column:
    """One column as a CSV field."""
    text = F.coalesce((F.col(col) if isinstance(col, str) else col).cast("string"), F.lit(missing))
    quoted = F.concat(F.lit(quote), F.replace(text, F.lit(quote), F.lit(quote * 2)), F.lit(quote))
    return F.when(text.rlike(r"[\r\n]") | text.contains(quote) | text.contains(separator), quoted).otherwise(text)


def csv_line(columns: Sequence[Column | str], separator: str = ",", missing: str = "", quote: str = '"') -> Column:
    """The columns as one CSV record, without a line terminator."""
    return F.concat_ws(separator, *[csv_field(c, separator, missing, quote) for c in columns])


def csv_header(names: Sequence[str], separator: str = ",") -> str:
    """Header record for ``names``, quoted by the same rules."""
    out = []
    for name in names:
        if any(ch in name for ch in (separator, '"', "\r", "\n")):
            name = '"' + name.replace('"', '""') + '"'
        out.append(name)
    return separator.join(out)
