"""Split CSV files of any size into records in parallel, allowing for line breaks in quoted fields.

Spark's text reader splits a file into blocks of lines. Whether a line break ends a record depends on whether it
is inside quotes, and therefore on every preceding line. However, a line applies one of only four transitions to
the quote state: keep it, toggle it, or set it to either value. These transitions compose, so each block is
evaluated for both possible start states, and a scan over one row per block then resolves the actual state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    lag,
    last,
    lit,
    max_by,
    row_number,
    sort_array,
    when,
)

_QUOTED_CONTENT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_ENDS_IN_QUOTES_PATTERN = (
    rf'\A(?:(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+,)*+"{_QUOTED_CONTENT_PATTERN}\z'
)


def _accumulate_quote_state(
    transitions: DataFrame, running_window: WindowSpec
) -> DataFrame:
    """Compose the transitions up to each row: `fixed` sets the state or, if it is null, `swaps` toggles it."""
    with_parity = transitions.withColumn(
        "swaps", (F.sum("swaps").over(running_window) % 2).cast("int")
    )
    base_state = last(expr("fixed ^ swaps"), ignorenulls=True).over(running_window)
    return with_parity.withColumn("fixed", base_state.bitwiseXOR(col("swaps")))


def with_quote_state(lines: DataFrame, file_keys: Sequence[str]) -> DataFrame:
    """Compute the block-relative quote state of each line's `text`, as required by `assemble_records`.

    `block` and `line` order the lines within a file. The result is read twice, so the caller should materialise it.
    """
    opens_quote, stays_quoted = (
        concat(lit(prefix), "text").rlike(_ENDS_IN_QUOTES_PATTERN)
        for prefix in ("", '"')
    )
    transitions = lines.withColumns(
        {"opens": opens_quote, "stays": stays_quoted}
    ).selectExpr(
        "* except (opens, stays)",
        "if(opens = stays, int(opens), null) as fixed",
        "int(opens and not stays) as swaps",
    )
    block_window = Window.partitionBy(*file_keys, "block").orderBy("line")
    running_window = block_window.rowsBetween(Window.unboundedPreceding, 0)
    line_states = _accumulate_quote_state(transitions, running_window)
    for start_state in (0, 1):
        line_states = line_states.withColumn(
            f"within_{start_state}", expr(f"coalesce(fixed, swaps ^ {start_state})")
        )
    return line_states.select(
        *file_keys,
        "block",
        "text",
        row_number().over(block_window).alias("line"),
        (~col("text").rlike(rf"\A{_QUOTED_CONTENT_PATTERN}\z")).alias("has_lone_quote"),
        array("within_0", "within_1").alias("ends_within"),
        array(
            *(lag(f"within_{state}", 1, state).over(block_window) for state in (0, 1))
        ).alias("starts_within"),
        array(
            *(
                F.sum(1 - col(f"within_{state}")).over(running_window)
                for state in (0, 1)
            )
        ).alias("records_ended"),
    )


def compute_block_start_states(
    line_states: DataFrame, file_keys: Sequence[str]
) -> DataFrame:
    """Compute whether each block starts inside quotes (`entered`), and its line and record offsets.

    An unclosed quote is treated as literal text. If a file has one, `stray_line` is its line number.
    """
    blocks = line_states.groupBy(*file_keys, "block").agg(
        expr("max(struct(line, ends_within, records_ended)) as last"),
        expr("max(if(has_lone_quote, line, null)) as last_quote"),
    )
    file_window = Window.partitionBy(*file_keys).orderBy("block")
    preceding = file_window.rowsBetween(Window.unboundedPreceding, -1)
    whole_file = Window.partitionBy(*file_keys)
    from_unquoted = "last.ends_within[0]"
    from_quoted = "last.ends_within[1]"
    transitions = blocks.selectExpr(
        "*",
        f"if({from_unquoted} = {from_quoted}, {from_unquoted}, null) as fixed",
        f"int({from_unquoted} > {from_quoted}) as swaps",
    )
    last_quote_line = F.max(expr("lines_before + last_quote")).over(whole_file)
    return (
        _accumulate_quote_state(
            transitions, file_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        .withColumn("left_within", coalesce("fixed", "swaps"))
        .withColumn("entered", lag("left_within", 1, 0).over(file_window))
        .withColumn(
            "lines_before", coalesce(F.sum("last.line").over(preceding), lit(0))
        )
        .withColumn(
            "records_before",
            coalesce(
                F.sum(expr("last.records_ended[entered]")).over(preceding), lit(0)
            ),
        )
        .withColumn(
            "stray_line",
            when(max_by("left_within", "block").over(whole_file) == 1, last_quote_line),
        )
        .select(
            *file_keys,
            "block",
            "entered",
            "lines_before",
            "records_before",
            "stray_line",
        )
    )


def assemble_records(resolved_lines: DataFrame, file_keys: Sequence[str]) -> DataFrame:
    """Assemble lines into one row per `record`, without its line terminator and with a zero-based `record_no`.

    The input is the output of `with_quote_state` joined to that of `compute_block_start_states`.
    Only the lines of multiline records are shuffled.
    """
    lines_after_unclosed_quote = "greatest(lines_before + line - stray_line, 0)"
    numbered = resolved_lines.selectExpr(
        *file_keys,
        "struct(block, line, text) as piece",
        f"records_before + records_ended[entered] - (1 - ends_within[entered]) + {lines_after_unclosed_quote} as record_no",
        "starts_within[entered] + ends_within[entered] = 0 as is_whole",
    )
    single_line = numbered.filter("is_whole").selectExpr(
        *file_keys, "record_no", "piece.text as record"
    )
    multiline = numbered.filter("not is_whole").groupBy(*file_keys, "record_no")
    records = single_line.union(
        multiline.agg(array_join(sort_array(collect_list("piece"))["text"], "\n"))
    )
    return records.withColumn(
        "record",
        expr(r"if(endswith(record, '\r'), left(record, length(record) - 1), record)"),
    )
