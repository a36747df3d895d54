"""Format conversation turns as training text with a loss mask, and parse that text back."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.columns import bind_once, coalesce_empty
from tillcast.operators.skew import MAX_BROADCAST_KEYS, compute_block_offsets
from tillcast.sources.workspace import checkpoint_reliably

# Message format: MESSAGE_START, the role, a newline, turns joined by TURN_SEPARATOR, MESSAGE_END.
MESSAGE_START = "<|im_start|>"
TURN_SEPARATOR = "<|im_sep|>"
MESSAGE_END = "<|im_end|>\n"

TURNS_PER_PART = 1024

MESSAGES_TYPE = "array<struct<role: string, texts: array<string>>>"
SPANS_TYPE = "array<struct<start: bigint, length: bigint>>"


def format_chats(
    turns: DataFrame,
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Return the `formatted` text and its `loss_spans` for each `conv_id` and `part`.

    Rows are ordered by `turn`, and consecutive turns with the same role are merged into one
    message. Special tokens in roles and texts are escaped, so `parse_chat` recovers every row. Each
    span covers exactly one text of a trained role, in zero-based code point offsets.

    The ordered rows are split into parts of `turns_per_part` rows, regardless of their turn
    numbers, so very long conversations are distributed across tasks. Each part receives the roles
    of its adjacent turns, and a message may continue into the next part. Concatenating the parts
    in order therefore gives the same text for any part size.

    Texts are never truncated. Null turn numbers sort last. Rows with the same turn number,
    including duplicates, are all kept and ordered by role and text. A null role or text is treated
    as empty, and rows with a null `conv_id` form one conversation. Other columns are dropped. Empty
    input returns no rows.
    """
    role = coalesce_empty("role").alias("role")
    text = coalesce_empty().alias("text")
    turns_df = turns.select(
        "conv_id", F.struct(F.isnull("turn"), "turn", role, text).alias("turn")
    )
    parts = _split_into_parts(turns_df, turns_per_part).groupBy("conv_id", "part")
    parts = parts.agg(
        F.sort_array(F.collect_list("turn")).alias("turns"),
        *[F.max(name).alias(name) for name in ("role_before", "role_after")],
    )
    layout = bind_once(
        _merge_turns(F.col("turns")),
        lambda messages: _build_layout(messages, trained_roles),
    )
    return parts.select(
        "conv_id", "part", F.inline(F.transform(F.array(layout), _render_layout))
    )


def parse_chat(formatted: Column) -> Column:
    """Parse a complete formatted chat into the `role` and `text` of each turn."""

    def parse_message(message: Column) -> Column:
        def extract_turns(role: Column) -> Column:
            body_length = F.length(message) - F.length(role) - 1 - len(MESSAGE_END)
            texts = F.split(
                F.substring(message, F.length(role) + 2, body_length),
                re.escape(TURN_SEPARATOR),
            )
            unescaped_role = unescape(
                F.replace(role, F.lit(r"<\n"), F.lit("\n"))
            ).alias("role")
            return F.transform(
                texts,
                lambda text: F.struct(unescaped_role, unescape(text).alias("text")),
            )

        return bind_once(F.substring_index(message, "\n", 1), extract_turns)

    messages = F.filter(
        F.split(formatted, re.escape(MESSAGE_START)), lambda _, index: index > 0
    )
    return F.flatten(F.transform(messages, parse_message))


def extract_loss_text(formatted: Column, spans: Column) -> Column:
    """Return the unescaped, concatenated text covered by the loss mask."""
    texts = F.transform(
        spans, lambda s: unescape(F.substring(formatted, s.start + 1, s.length))
    )
    return F.concat_ws("", texts)


def escape(text: Column) -> Column:
    """Insert a backslash after each `<` followed by a pipe or backslash, so no `<|` remains."""
    return F.regexp_replace(text, r"<(?=[|\\])", r"<\\")


def unescape(text: Column) -> Column:
    """Remove the backslashes inserted by `escape`."""
    return F.replace(text, F.lit("<\\"), F.lit("<"))


def _split_into_parts(df: DataFrame, part_size: int) -> DataFrame:
    """Assign each `turn` to a `part`, adding boundary rows that carry each part's adjacent roles.

    Most conversations fit in one part and need no ranking. Longer ones are identified by the hash
    bucket of their id, which bounds the broadcast size. A hash collision only means that a short
    conversation is ranked as well.
    """
    bucket = F.pmod(F.xxhash64("conv_id"), F.lit(MAX_BROADCAST_KEYS))
    long_chats_df = df.groupBy("conv_id").count().filter(F.col("count") > part_size)
    long_chats_df = F.broadcast(
        checkpoint_reliably(long_chats_df.select(bucket.alias("long_cell")).distinct())
    )
    single_part_df, multi_part_df = (
        df.join(long_chats_df, bucket == F.col("long_cell"), how)
        for how in ("anti", "semi")
    )

    def build_row_sql(
        part: str, turn: str = "NULL", before: str = "NULL", after: str = "NULL"
    ) -> str:
        return f"({part} AS part, {turn} AS turn, {before} AS role_before, {after} AS role_after)"

    current_part, next_part, prev_part = (
        f"({rank}) div {part_size:d}" for rank in ("n", "n + 1", "n - 1")
    )
    rows_sql = f"""array(
        {build_row_sql(current_part, "turn")},
        IF({next_part} > {current_part} AND n + 1 < group_rows, {build_row_sql(next_part, before="turn.role")}, NULL),
        IF({prev_part} < {current_part} AND n > 0, {build_row_sql(prev_part, after="turn.role")}, NULL))"""
    multi_part_df = _add_group_rank(multi_part_df).selectExpr(
        "conv_id", f"inline(array_compact({rows_sql}))"
    )
    return multi_part_df.unionByName(
        single_part_df.withColumn("part", F.lit(0)), allowMissingColumns=True
    )


def _add_group_rank(df: DataFrame) -> DataFrame:
    """Add each row's rank `n` out of `group_rows`, using a range sort where ties may span partitions."""
    indexed_df = checkpoint_reliably(
        df.withColumn("place", F.monotonically_increasing_id())
    )
    position_cols = {
        "block": F.spark_partition_id(),
        "place": F.monotonically_increasing_id(),
    }
    # Wrap the id in a struct to get a null-safe join key.
    sorted_df = indexed_df.orderBy("conv_id", "turn", "place").withColumn(
        "chat", F.struct("conv_id")
    )
    positioned_df = checkpoint_reliably(sorted_df.withColumns(position_cols))
    block_offsets_df = compute_block_offsets(
        positioned_df, ["chat"], first_place=F.min("place")
    )
    rank = F.expr("rows_before + place - first_place")
    return positioned_df.join(block_offsets_df, ["chat", "block"]).withColumn("n", rank)


def _merge_turns(turns: Column) -> Column:
    """Merge consecutive turns with the same role into messages."""

    def append_turn(messages: Column, turn: Column) -> Column:
        last_message = F.try_element_at(messages, F.lit(-1))
        is_same_role = last_message.role.eqNullSafe(turn.role)
        prev_messages = F.slice(
            messages, 1, F.size(messages) - is_same_role.cast("int")
        )
        texts = F.array_append(
            F.when(is_same_role, last_message.texts).otherwise(F.array()), turn.text
        )
        return F.array_append(
            prev_messages, F.struct(turn.role.alias("role"), texts.alias("texts"))
        )

    return F.aggregate(turns, F.array().cast(MESSAGES_TYPE), append_turn)


def _build_layout(messages: Column, trained_roles: Sequence[str]) -> Column:
    """Return each turn's escaped text with the markup that goes `before` and `after` it."""

    def build_turns(message: Column, message_index: Column) -> Column:
        role = F.replace(escape(message.role), F.lit("\n"), F.lit(r"<\n"))
        continues_prev_part = (message_index == 0) & message.role.eqNullSafe(
            F.col("role_before")
        )
        continues_in_next_part = (
            message_index + 1 == F.size(messages)
        ) & message.role.eqNullSafe(F.col("role_after"))
        prefix = F.when(continues_prev_part, TURN_SEPARATOR).otherwise(
            F.concat(F.lit(MESSAGE_START), role, F.lit("\n"))
        )
        suffix = F.when(continues_in_next_part, "").otherwise(MESSAGE_END)
        return F.transform(
            message.texts,
            lambda text, turn_index: F.struct(
                F.when(turn_index == 0, prefix)
                .otherwise(TURN_SEPARATOR)
                .alias("before"),
                escape(text).alias("text"),
                F.when(turn_index + 1 == F.size(message.texts), suffix)
                .otherwise("")
                .alias("after"),
                message.role.isin(*trained_roles).alias("is_trained"),
            ),
        )

    return F.flatten(F.transform(messages, build_turns))


def _render_layout(layout: Column) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc.chars + F.length(turn.before)
        length = F.length(turn.text).cast("bigint")
        span = F.struct(start.alias("start"), length.alias("length"))
        updated_spans = F.array_append(acc.spans, span)
        return F.struct(
            (start + length + F.length(turn.after)).alias("chars"),
            F.when(turn.is_trained, updated_spans).otherwise(acc.spans).alias("spans"),
        )

    initial_acc = F.struct(
        F.lit(0).cast("bigint").alias("chars"),
        F.array().cast(SPANS_TYPE).alias("spans"),
    )
    rendered_turns = F.transform(
        layout, lambda turn: F.concat(turn.before, turn.text, turn.after)
    )
    return F.struct(
        F.concat_ws("", rendered_turns).alias("formatted"),
        F.aggregate(layout, initial_acc, accumulate_spans).spans.alias("loss_spans"),
    )
