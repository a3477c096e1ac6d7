"""Fixed-width records: one line of UTF-8 text per row, with widths counted in code points."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.layouts import Field, Layout
from wardbook.sources import files


def fixed_width_record(
    df: DataFrame, layout: Layout, blank_draws: bool = False
) -> Column:
    """Return a column that formats each row of ``df`` as a fixed-width record.

    Values are truncated on the right or padded with spaces to the field width; nulls and line breaks
    become spaces. If ``blank_draws`` is set, randomly generated fields are left blank.
    """

    def pad(field: Field, value_expr: str) -> str:
        return f"{'lpad' if field.right_aligned else 'rpad'}({value_expr}, {field.width}, ' ')"

    record = F.concat_ws("", layout.texts(df, pad, blank_draws))
    return F.replace(
        F.replace(record, F.lit("\r"), F.lit(" ")), F.lit("\n"), F.lit(" ")
    )


def write_lines(lines_df: DataFrame, path: str) -> None:
    """Write a single string column as headerless text files, overwriting the job's previous output."""
    lines_df.write.mode("overwrite").text(
        files.claim_output(lines_df.sparkSession, path)
    )


def split_records(lines_df: DataFrame, layout: Layout) -> DataFrame:
    """Parse the ``value`` column and append the layout's fields, trimming padding and converting blanks to null.

    ``substring`` rescans the UTF-8 string from the start for every field, so a regular expression is
    used instead to split the line at all field boundaries in a single pass.
    """
    pattern = "".join(f"(.{{{field.width}}})" for field in layout)
    delimited = F.regexp_replace(
        "value",
        rf"(?s)\A{pattern}\z",
        "\n".join(f"${i + 1}" for i in range(len(layout))),
    )
    field_exprs = (
        f"nullif({'ltrim' if field.right_aligned else 'rtrim'}(get(_parts, {i})), '') AS {field.name}"
        for i, field in enumerate(layout)
    )
    return lines_df.withColumn("_parts", F.split(delimited, "\n")).selectExpr(
        *lines_df.columns, *field_exprs
    )
