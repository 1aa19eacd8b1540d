"""Console preview of a stream's new rows, with untruncated values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from wattshed.sources.scratch import materialized
from wattshed.sources.tables import Table

MAX_PREVIEW_ROWS = 20

_SEPARATOR = " | "
_LINE_BREAKS = "\n\v\f\r\x1c\x1d\x1e\x85\u2028\u2029"
_ESCAPES = {
    ord(char): char.encode("unicode_escape").decode() for char in _LINE_BREAKS + "\x1b"
}


def build_preview_writer(
    df: DataFrame, audit_table: Table | None = None, id_column: str = "message_id"
) -> DataStreamWriter:
    """Return a writer that prints each batch's ID, column names and first 20 rows by ``id_column``, one per line.

    If ``audit_table`` is given, every row, printed or not, is appended to it with ``batch_no`` and ``printed_line``.
    """

    def print_batch(batch_df: DataFrame, batch_id: int) -> dict[int, str]:
        preview_rows = (
            batch_df.orderBy(id_column)
            .limit(MAX_PREVIEW_ROWS)
            .select(id_column, _format_row(batch_df.columns))
            .collect()
        )
        lines = {row_id: line.translate(_ESCAPES) for row_id, line in preview_rows}
        print(
            f"Batch: {batch_id}",
            _SEPARATOR.join(batch_df.columns),
            *lines.values(),
            sep="\n",
            flush=True,
        )
        return lines

    def print_and_save_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch, since deduplication could retain a different message if it were recomputed.
        with materialized(batch_df, "preview") as materialized_df:
            lines = print_batch(materialized_df, batch_id)
            lines_by_id = F.create_map(
                *(F.lit(part) for entry in lines.items() for part in entry)
            ).cast("map<bigint,string>")
            audit_table.append_batch(
                materialized_df.withColumn(
                    "printed_line", F.try_element_at(lines_by_id, id_column)
                ),
                batch_id,
            )

    return df.writeStream.foreachBatch(
        print_and_save_batch if audit_table else print_batch
    )


def _format_row(columns: list[str]) -> Column:
    return F.concat_ws(
        _SEPARATOR,
        *(F.coalesce(F.col(name).cast("string"), F.lit("NULL")) for name in columns),
    )
