"""Chat formatting for supervised training, using only Spark expressions.

Consecutive turns with the same role are merged into one message, with a separator token between turns::

    <|role|>user<|text|>Hello<|next|>Anyone there?<|end|>
    <|role|>assistant<|text|>Yes.<|end|>

Control tokens inside roles and texts are reversibly escaped, so input text cannot inject a turn.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.keys import salted_lookup

ROLE = "<|role|>"
TEXT = "<|text|>"
NEXT = "<|next|>"
END = "<|end|>\n"

# Matches what follows the opening bracket of a control token in this and other common chat templates:
# <|...|>, <s>, </s>, <<SYS>>, <</SYS>>, [INST] and [/INST].
_CONTROL_TAIL = r"\\*+(?:\||/?s>|/?SYS>|/?INST\])"


def escape(text: Column) -> Column:
    """Insert an extra backslash after the opening bracket of each control token; other text is unchanged."""
    return F.regexp_replace(text, rf"([<\[])(?={_CONTROL_TAIL})", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(?={_CONTROL_TAIL})", "$1")


def format_conversations(
    turns: DataFrame,
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = 256,
) -> DataFrame:
    """Render rows of ``conv_id, turn, role, text`` as ``conv_id, part, n_parts, formatted, loss_spans``.

    ``loss_spans`` is the loss mask: the zero-based ``start`` and the ``length``, in code points, of each text whose
    role is in ``loss_roles``. A conversation is split into ``n_parts`` parts of at most ``turns_per_part`` turns,
    distributed across tasks by turn number. Concatenate the parts in ``part`` order to get the full conversation.

    Turns are ordered by ``turn`` with nulls last, breaking ties by role and then text. Duplicate rows are kept as
    separate turns. A null role or text is treated as empty, and texts are never truncated. Rows with a null
    ``conv_id`` form one conversation. Other columns are ignored, and empty input returns no rows.
    """
    df = turns.select(
        "conv_id",
        F.col("turn").cast("long"),
        *[
            F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
            for name in ("role", "text")
        ],
    )
    # Wrapping the fields in a struct makes the join key null-safe.
    key = F.expr(
        f"struct(conv_id, turn IS NULL AS unnumbered, turn div {turns_per_part} AS stretch)"
    )
    df = df.withColumn("key", key)
    rank = F.row_number().over(
        Window.partitionBy("key").orderBy("turn", "role", "text")
    )
    parts = (
        df.withColumn("overflow", F.floor((rank - 1) / turns_per_part))
        .groupBy("key", "overflow")
        .agg(
            F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias(
                "turns"
            )
        )
    )
    merged = parts.join(
        _find_multipart_conversations(df, turns_per_part), "key", "left"
    ).select(
        "key.conv_id",
        F.struct("key.unnumbered", "key.stretch", "overflow").alias("part"),
        F.coalesce("n_parts", F.lit(1)).alias("n_parts"),
        _merge_same_role(F.col("turns")).alias("messages"),
    )
    return merged.select(
        "conv_id",
        "part",
        "n_parts",
        F.array_join(F.transform("messages", _render_message), "").alias("formatted"),
        _loss_spans(F.col("messages"), loss_roles).alias("loss_spans"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation back into the ``role`` and ``text`` of each original turn."""

    def parse_message(message: Column) -> Column:
        role = unescape(
            F.substr(F.substring_index(message, TEXT, 1), F.lit(len(ROLE) + 1))
        )
        texts = F.split(F.substring_index(message, TEXT, -1), rf"\Q{NEXT}\E")
        return F.transform(
            texts,
            lambda text: F.struct(role.alias("role"), unescape(text).alias("text")),
        )

    return F.flatten(
        F.transform(
            F.array_remove(F.split(formatted, rf"\Q{END}\E"), ""), parse_message
        )
    )


def masked_text(formatted: Column, loss_spans: Column) -> Column:
    """Concatenate the unescaped texts covered by the loss mask, without a separator."""
    texts = F.transform(
        loss_spans,
        lambda span: unescape(F.substring(formatted, span.start + 1, span["length"])),
    )
    return F.array_join(texts, "")


def audit_formatting(turns: DataFrame) -> DataFrame:
    """Format conversations, parse them back and compute checksums for reconciliation with the source.

    Returns one row per conversation: ``n_turns``, ``turns_sha256`` over each turn's newline-terminated role and
    text, ``loss_chars`` and ``loss_sha256`` of the masked text, and ``formatted_chars``. Each part is parsed in the
    task that formatted it, and single-part conversations are hashed there too. Partial SHA-256 digests cannot be
    merged, so unlike formatting, this requires the full text of a multipart conversation to fit in one row.
    """
    parts = format_conversations(turns).withColumns(
        {
            "turns": parse_turns(F.col("formatted")),
            "loss": masked_text(F.col("formatted"), F.col("loss_spans")),
        }
    )
    lines = F.array_join(
        F.transform(
            "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
        ),
        "",
    )

    def prehash(text: Column) -> Column:
        return F.when(F.col("n_parts") == 1, F.sha2(text, 256)).otherwise(text)

    def finalize_hash(partials: Column) -> Column:
        return F.when(F.size(partials) == 1, partials[0]).otherwise(
            F.sha2(F.array_join(partials, ""), 256)
        )

    per_part = parts.select(
        "conv_id",
        F.struct(
            "part", prehash(lines).alias("lines"), prehash(F.col("loss")).alias("loss")
        ).alias("piece"),
        F.size("turns").alias("n_turns"),
        F.length("loss").alias("loss_chars"),
        F.length("formatted").alias("formatted_chars"),
    )
    totals = [
        F.sum(name).alias(name) for name in ("n_turns", "loss_chars", "formatted_chars")
    ]
    per_conversation = per_part.groupBy("conv_id").agg(
        F.sort_array(F.collect_list("piece")).alias("pieces"), *totals
    )
    return per_conversation.select(
        "conv_id",
        "n_turns",
        finalize_hash(F.col("pieces.lines")).alias("turns_sha256"),
        "loss_chars",
        finalize_hash(F.col("pieces.loss")).alias("loss_sha256"),
        "formatted_chars",
    )


def _find_multipart_conversations(df: DataFrame, turns_per_part: int) -> DataFrame:
    """Return each ``key`` of the multipart conversations with its ``n_parts``, without reading any text."""
    part_counts = df.groupBy("key").agg(
        F.ceil(F.count("*") / turns_per_part).alias("parts")
    )
    part_counts = part_counts.withColumn("conversation", F.struct("key.conv_id"))
    totals = (
        part_counts.groupBy("conversation")
        .agg(F.sum("parts").alias("n_parts"))
        .where("n_parts > 1")
    )
    return (
        salted_lookup(part_counts, totals, "conversation", ["key"])
        .select("key", "n_parts")
        .dropna()
    )


def _merge_same_role(turns: Column) -> Column:
    """Merge consecutive same-role turns of a sorted array into messages with a ``role`` and escaped ``texts``."""

    def append_turn(messages: Column, turn: Column) -> Column:
        last = F.try_element_at(messages, F.lit(-1))
        text = escape(turn.text)
        updated_last = last.withField("texts", F.array_append(last.texts, text))
        merged = F.array_append(
            F.slice(messages, 1, F.size(messages) - 1), updated_last
        )
        appended = F.array_append(
            messages, F.struct(turn.role.alias("role"), F.array(text).alias("texts"))
        )
        return F.when(last.role == turn.role, merged).otherwise(appended)

    return F.aggregate(
        turns,
        F.array().cast("array<struct<role: string, texts: array<string>>>"),
        append_turn,
    )


def _render_header(message: Column) -> Column:
    return F.concat(F.lit(ROLE), escape(message.role), F.lit(TEXT))


def _render_message(message: Column) -> Column:
    return F.concat(
        _render_header(message), F.array_join(message.texts, NEXT), F.lit(END)
    )


def _loss_spans(messages: Column, loss_roles: Sequence[str]) -> Column:
    def get_layout(message: Column) -> Column:
        """For each text, return the preceding markup length, the text length and whether it counts toward the loss."""
        return F.transform(
            message.texts,
            lambda text, index: F.struct(
                F.when(index == 0, len(END) + F.length(_render_header(message)))
                .otherwise(len(NEXT))
                .alias("gap"),
                F.length(text).alias("chars"),
                message.role.isin(list(loss_roles)).alias("learned"),
            ),
        )

    def accumulate_spans(acc: Column, text: Column) -> Column:
        span = F.struct((acc.at + text.gap).alias("start"), text.chars.alias("length"))
        spans = F.when(text.learned, F.array_append(acc.spans, span)).otherwise(
            acc.spans
        )
        return F.struct(
            (acc.at + text.gap + text.chars).alias("at"), spans.alias("spans")
        )

    empty_spans = F.array().cast("array<struct<start: int, length: int>>")
    initial = F.struct(F.lit(-len(END)).alias("at"), empty_spans.alias("spans"))
    return F.aggregate(
        F.flatten(F.transform(messages, get_layout)),
        initial,
        accumulate_spans,
        lambda acc: acc.spans,
    )
