"""Column expressions shared across operators. All of them run in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    element_at,
    flatten,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

_SUMS_PER_CHUNK = 256


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def text_hash() -> Column:
    """Hash ``text`` as a secondary join key, so results join back to the right row even with duplicate ids."""
    return F.hash("text").alias("edition")


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def with_struct_fields(df: DataFrame, result: Column) -> DataFrame:
    """Add a struct's fields as columns, overwriting columns with the same name. The struct is evaluated once."""
    return flatten_row_result(
        df.select(F.struct("*").alias("row"), result.alias("result"))
    )


def flatten_row_result(df: DataFrame) -> DataFrame:
    """Flatten the ``row`` and ``result`` structs into columns. ``result`` takes precedence on name collisions."""
    fields = {
        name.lower(): col(struct)[name].alias(name)
        for struct in ("row", "result")
        for name in df.schema[struct].dataType.names
    }
    return df.select(*fields.values())


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda x: body(x))[0]


def prefix_sums(values: Column) -> Column:
    """Return the inclusive prefix sums of an integer array.

    Appending to an array copies it, so long arrays are summed in chunks, each offset by the preceding running total.
    """

    def accumulate(numbers: Column, initial: Column) -> Column:
        return aggregate(
            numbers,
            array(initial),
            lambda acc, x: array_append(acc, element_at(acc, -1) + x),
        )

    def accumulate_chunks(chunks: Column) -> Column:
        totals = transform(
            chunks, lambda chunk: aggregate(chunk, lit(0), lambda acc, x: acc + x)
        )
        offsets = F.slice(accumulate(totals, lit(0)), 1, size(chunks))
        return flatten(
            zip_with(
                chunks,
                offsets,
                lambda chunk, offset: F.slice(
                    accumulate(chunk, offset), 2, size(chunk)
                ),
            )
        )

    def split_into_chunks(numbers: Column) -> Column:
        starts = sequence(lit(1), greatest(size(numbers), lit(1)), lit(_SUMS_PER_CHUNK))
        return transform(starts, lambda start: F.slice(numbers, start, _SUMS_PER_CHUNK))

    return let(let(values, split_into_chunks), accumulate_chunks)


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated list of ``kind:start:end``."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with ``[kind]``. Overlapping spans are merged, using the earliest span's kind."""
    sort_fields = ("start", "end", "kind")
    sorted_spans = sort_array(
        transform(
            spans,
            lambda span: F.struct(*(span[name].alias(name) for name in sort_fields)),
        )
    )

    def redact_span(acc: Column, span: Column) -> Column:
        fragment = concat(
            substring(text, acc.at + 1, span.start - acc.at),
            lit("["),
            span.kind,
            lit("]"),
        )
        redacted = concat(acc.done, when(span.start >= acc.at, fragment).otherwise(""))
        return F.struct(redacted.alias("done"), greatest(acc.at, span.end).alias("at"))

    initial = F.struct(lit("").alias("done"), lit(0).alias("at"))
    return aggregate(
        sorted_spans,
        initial,
        redact_span,
        lambda acc: concat(acc.done, substr(text, acc.at + 1)),
    )
