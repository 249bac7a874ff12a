"""CSV export for download: semicolon separated, every cell quoted, CRLF line ends."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def plain_number(col: Column, data_type: T.DataType) -> Column:
    """Render a number in plain decimal notation (no exponent), NULL kept."""
    if isinstance(data_type, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return col.cast("string")
    whole = col == F.floor(col)
    as_int = F.floor(col).cast("decimal(38,0)").cast("string")
    as_dec = F.regexp_replace(F.regexp_replace(col.cast("decimal(38,12)").cast("string"),
                                               "0+$", ""), r"\.$", "")
    return F.when(col.isNull(), F.lit(None).cast("string")).when(whole, as_int).otherwise(as_dec)


def as_text_columns(df: DataFrame) -> DataFrame:
    """Every column as text: dates as yyyy-MM-dd, numbers in plain decimal notation."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.DateType):
            cols.append(F.date_format(c, "yyyy-MM-dd").alias(f.name))
        elif isinstance(f.dataType, T.NumericType):
            cols.append(plain_number(c, f.dataType).alias(f.name))
        else:
            cols.append(c.cast("string").alias(f.name))
    return df.select(*cols)


def export_csv(df: DataFrame, path: str, single_file: bool = True) -> str:
    """Write ``df`` as UTF-8 CSV: header, ';' separator, all cells quoted, quotes doubled, CRLF.

    NULL is written as an empty quoted cell. ``single_file`` gathers the rows
    into one file for download; use it only for bounded results such as the
    trips active on one date.
    """
    out = as_text_columns(df).fillna("")
    if single_file:
        out = out.coalesce(1)
    (out.write.mode("overwrite").option("header", "true").option("sep", ";")
        .option("quoteAll", "true").option("escape", '"').option("lineSep", "\r\n")
        .option("encoding", "UTF-8").option("emptyValue", '""').csv(path))
    return path
