"""Rebuild conversations from an event log and render them for training, using only Spark SQL.

Events have the columns `conv_id, turn, message_id, seq, kind, role, text`, where `kind` is one of:

- `start`: begins a message, with a role and optional text;
- `delta`: appends text to a streamed message;
- `edit`: replaces the entire text;
- `regenerate`: restarts the response, optionally followed by deltas;
- `delete`: removes the message, unless a later event restores it.

The log is partitioned by conversation and *part* (a range of turn numbers), so that a very long
conversation does not become a hot key. `format_event_log` replays and renders with that single
shuffle. A turn is rendered as `<turn role="user">`, a newline, its text and `</turn>`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakecourier.llm.expressions import text_or_empty

RESET_EVENTS = ("start", "edit", "regenerate", "delete")
TRAINED_ROLE = "assistant"
TURNS_PER_PART = 256

_PART_KEY = ["conv_id", "part"]
_MESSAGE_KEY = [*_PART_KEY, "turn", "message_id"]
_TURN_CLOSE_TAG = "</turn>\n"
_TURN_PATTERN = r'(?s)<turn role="([^"]*+)">\n(.*?)</turn>\n'


def format_event_log(
    events: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Combine `replay_events` and `render_conversations`, shuffling the texts only once."""
    return _render_parts(_replay_events(events, turns_per_part))


def turn_part_number(turns_per_part: int = TURNS_PER_PART) -> Column:
    return F.floor(F.col("turn") / turns_per_part)


def replay_events(events: DataFrame) -> DataFrame:
    """Return the final `conv_id, turn, message_id, role, text` of each message in the log.

    Events are applied in `seq` order (nulls first), regardless of input order; ties are broken by
    kind, role and text. Events are deduplicated, and unknown kinds are ignored. Null text is
    treated as empty, the last non-null role is used, and null keys are grouped like any other
    value. A message with no start event is built from its remaining deltas. Other columns are
    ignored, and an empty log returns no rows.
    """
    return _replay_events(events, turns_per_part=1).drop("part")


def _replay_events(events: DataFrame, turns_per_part: int) -> DataFrame:
    event_log = events.filter(F.col("kind").isin("delta", *RESET_EVENTS)).select(
        *("conv_id", "turn", "message_id", "seq", "kind", "role"),
        turn_part_number(turns_per_part).alias("part"),
        text_or_empty("text").alias("text"),
    )
    event_log = event_log.repartition(*_PART_KEY).distinct()
    is_delta = F.col("kind") == "delta"
    seq_window = Window.partitionBy(*_MESSAGE_KEY).orderBy(
        "seq", is_delta, "kind", "role", "text"
    )
    message_window = Window.partitionBy(*_MESSAGE_KEY)
    numbered = event_log.withColumn("step", F.row_number().over(seq_window)).withColumn(
        "last_reset",
        F.max(F.when(~is_delta, F.col("step")).otherwise(0)).over(message_window),
    )
    is_current = F.col("step") >= F.col("last_reset")
    fragment = F.when(
        is_current & (F.col("kind") != "delete"), F.struct("step", "text")
    )
    messages = numbered.groupBy(*_MESSAGE_KEY).agg(
        F.max_by("role", F.when(F.col("role").isNotNull(), F.col("step"))).alias(
            "role"
        ),
        F.sort_array(F.collect_list(fragment))["text"].alias("parts"),
    )
    text = F.array_join("parts", "").alias("text")
    return messages.filter(F.size("parts") > 0).select(*_MESSAGE_KEY, "role", text)


def render_conversations(messages: DataFrame, turns_per_part: int = 256) -> DataFrame:
    """Format `conv_id, turn, role, text` rows as `conv_id, part, n_turns, formatted, loss_spans`.

    Each conversation is split into parts of `turns_per_part` turn numbers to bound the row size;
    concatenating the parts in order gives the full conversation. `loss_spans` locate the assistant
    texts in `formatted`, as end-exclusive code point offsets.

    Rows with the same turn number are all kept, ordered by role and text. Null turns come last, in
    the null part. A null role or text is treated as empty, and texts are never truncated. Other
    columns are ignored, and empty input returns no rows.
    """
    part = turn_part_number(turns_per_part).alias("part")
    return _render_parts(messages.select("conv_id", part, "turn", "role", "text"))


def _render_parts(messages: DataFrame) -> DataFrame:
    role = _escape_role(text_or_empty("role"))
    turns = messages.select(
        *_PART_KEY,
        "turn",
        text_or_empty("role").alias("role"),
        F.concat(F.lit('<turn role="'), role, F.lit('">\n')).alias("opening"),
        text_or_empty("text").alias("text"),
    )
    part_window = Window.partitionBy(*_PART_KEY).orderBy("turn", "role", "text")
    rendered = F.concat("opening", escape(F.col("text")), F.lit(_TURN_CLOSE_TAG))
    end = F.sum(F.length("rendered")).over(
        part_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = turns.withColumn("rendered", rendered).withColumn("end", end)
    text_start = F.col("end") - F.length("rendered") + F.length("opening")
    span = F.struct(
        text_start.alias("start"), (F.col("end") - len(_TURN_CLOSE_TAG)).alias("end")
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("end", "rendered")))["rendered"]
    loss_spans = F.collect_list(F.when(F.col("role") == TRAINED_ROLE, span))
    return with_offsets.groupBy(*_PART_KEY).agg(
        F.count("*").alias("n_turns"),
        F.array_join(sorted_turns, "").alias("formatted"),
        F.sort_array(loss_spans).alias("loss_spans"),
    )


def escape(text: Column) -> Column:
    """Escape only turn tags and sequences that could be mistaken for escaped characters."""
    return F.regexp_replace(
        F.regexp_replace(text, "&(?=lt;|amp;)", "&amp;"), "<(?=/?turn)", "&lt;"
    )


def unescape(text: Column) -> Column:
    return _replace_each(text, {"&lt;": "<", "&amp;": "&"})


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation back into its original `struct<role, text>` turns."""
    roles, texts = (
        F.regexp_extract_all(formatted, F.lit(_TURN_PATTERN), group) for group in (1, 2)
    )

    def build_turn(role: Column, text: Column) -> Column:
        role = unescape(_replace_each(role, {"&quot;": '"'}))
        return F.struct(role.alias("role"), unescape(text).alias("text"))

    return F.zip_with(roles, texts, build_turn)


def extract_loss_text(formatted: Column, spans: Column) -> Column:
    """Return the concatenated, unescaped text covered by the loss mask."""

    def extract_span(span: Column) -> Column:
        return unescape(
            F.substr(formatted, span["start"] + 1, span["end"] - span["start"])
        )

    return F.array_join(F.transform(spans, extract_span), "")


def _escape_role(role: Column) -> Column:
    return _replace_each(role, {"&": "&amp;", "<": "&lt;", '"': "&quot;"})


def _replace_each(text: Column, replacements: dict[str, str]) -> Column:
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text
