r"""Format conversations as training text with a loss mask, using only Spark expressions.

Consecutive turns with the same role are merged into one message, each keeping its own ``<text>``
tag::

    <turn>user<text>Hello<text>Anyone there?</turn>
    <turn>assistant<text>Yes.</turn>

Control tags inside a role or text are escaped by adding a backslash after the ``<``, so ``</turn>``
becomes ``<\/turn>`` and ``<\/turn>`` becomes ``<\\/turn>``. Other content is unchanged. This
prevents turn injection and lets ``parse_turns`` recover every original row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fulfil.llm.support.tables import coalesce_empty

_OPEN = "<turn>"
_TEXT = "<text>"
_CLOSE = "</turn>\n"
_CONTROL_TAG_SUFFIX = r"\\*(?:/?turn|text)>"
_MESSAGES_TYPE = "array<struct<role: string, texts: array<string>>>"
_SPANS_TYPE = "array<struct<start: int, length: int>>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, f"<(?={_CONTROL_TAG_SUFFIX})", r"<\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"<\\(?={_CONTROL_TAG_SUFFIX})", "<")


def _merge_turn(messages: Column, turn: Column) -> Column:
    last_message = F.try_element_at(messages, F.lit(-1))
    extended_message = last_message.withField(
        "texts", F.array_append(last_message["texts"], escape(turn["text"]))
    )
    new_message = F.struct(
        turn["role"].alias("role"), F.array(escape(turn["text"])).alias("texts")
    )
    prior_messages = F.slice(messages, 1, F.size(messages) - 1)
    merged = F.when(
        last_message["role"] == turn["role"],
        F.array_append(prior_messages, extended_message),
    )
    return merged.otherwise(F.array_append(messages, new_message))


def _render(message: Column) -> Column:
    body = F.concat_ws(_TEXT, escape(message["role"]), message["texts"])
    return F.concat(F.lit(_OPEN), body, F.lit(_CLOSE))


def _loss_spans(messages: Column, loss_roles: Sequence[str]) -> Column:
    def make_state(offset: Column, spans: Column) -> Column:
        return F.struct(offset.alias("at"), spans.alias("spans"))

    def accumulate_message(message_acc: Column, message: Column) -> Column:
        def accumulate_text(text_acc: Column, text: Column) -> Column:
            start = text_acc["at"] + len(_TEXT)
            span = F.struct(start.alias("start"), F.length(text).alias("length"))
            updated_spans = F.when(
                message["role"].isin(*loss_roles),
                F.array_append(text_acc["spans"], span),
            )
            return make_state(
                start + F.length(text), updated_spans.otherwise(text_acc["spans"])
            )

        header_end = message_acc["at"] + len(_OPEN) + F.length(escape(message["role"]))
        return F.aggregate(
            message["texts"],
            make_state(header_end, message_acc["spans"]),
            accumulate_text,
            lambda acc: make_state(acc["at"] + len(_CLOSE), acc["spans"]),
        )

    initial_state = make_state(F.lit(0), F.array().cast(_SPANS_TYPE))
    return F.aggregate(
        messages, initial_state, accumulate_message, lambda acc: acc["spans"]
    )


def format_conversations(
    turns: DataFrame,
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_segment: int = 1024,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

    Returns ``conv_id``, ``segment``, ``n_messages``, ``formatted`` and ``loss_spans``. Each span is
    the zero-based start and length, in code points, of a text from one of the ``loss_roles``. To
    limit task memory on long conversations, each range of ``turns_per_segment`` turn numbers gets a
    separate row. Concatenating the rows in ``segment`` order gives the full conversation.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role
    and text, and duplicate rows are kept. Rows with a null ``conv_id`` form one conversation.
    """
    turn_number = F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1))
    segment = F.call_function("div", turn_number, F.lit(turns_per_segment))
    turn = F.struct(
        turn_number.alias("turn"),
        coalesce_empty("role").alias("role"),
        coalesce_empty("text").alias("text"),
    )
    sorted_turns = F.sort_array(F.collect_list(turn))
    merged = (
        turns.select("conv_id", "turn", "role", "text")
        .groupBy("conv_id", segment.alias("segment"))
        .agg(
            F.aggregate(
                sorted_turns, F.array().cast(_MESSAGES_TYPE), _merge_turn
            ).alias("messages")
        )
    )
    return merged.select(
        "conv_id",
        "segment",
        F.size("messages").alias("n_messages"),
        F.array_join(F.transform("messages", _render), "").alias("formatted"),
        _loss_spans(F.col("messages"), loss_roles).alias("loss_spans"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text back into the ``role`` and ``text`` of each original turn."""

    def build_turns(fields: Column) -> Column:
        return F.transform(
            F.slice(fields, 2, F.size(fields)),
            lambda text: F.struct(
                unescape(fields[0]).alias("role"), unescape(text).alias("text")
            ),
        )

    def split_fields(message: Column) -> Column:
        return F.split(F.substr(message, F.lit(len(_OPEN) + 1)), _TEXT)

    return F.flatten(
        F.transform(F.transform(F.split(formatted, _CLOSE), split_fields), build_turns)
    )


def loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Extract the unescaped text of each loss span, in order."""
    return F.transform(
        loss_spans,
        lambda span: unescape(F.substr(formatted, span["start"] + 1, span["length"])),
    )
