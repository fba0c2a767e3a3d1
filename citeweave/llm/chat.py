"""Reconstruct conversations from event logs and render them for training.

A rendered turn consists of ``<|im_start|>role``, a newline, the text, ``<|im_end|>`` and a newline.
This module uses only native DataFrame expressions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeweave.functions.expressions import ColumnOrName, bind_once
from citeweave.llm.arrays import prefix_scan, span, extract_substrings
from citeweave.llm.tables import sanitize_text

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TURN_PATTERN = r"(?s)<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n"

DELTA, DELETE = "delta", "delete"
RESET_EVENTS = ("message", "edit", "regenerate", DELETE)


def replay_events(events: DataFrame) -> DataFrame:
    """Replay an event log and return the final ``conv_id, turn, role, text`` of each turn.

    The input columns are ``conv_id, seq, turn, event, role, text``. A turn's events are applied in
    ``seq`` order; ``turn`` and ``seq`` may be of any sortable type.

    * ``message``, ``edit`` and ``regenerate`` overwrite the turn's text.
    * ``delta`` appends to the turn's text.
    * ``delete`` removes the turn, unless a later event overwrites its text.

    A turn takes the latest non-null role of its events, defaulting to an empty string. Unknown
    event types are ignored, and duplicate events are applied once. Null text is treated as empty.
    Null ids, turns and sequence numbers are ordinary values that sort first. Ties on ``seq`` go to
    the overwrite that sorts last, and deltas are then appended in text order.

    Superseded overwrites are discarded before the shuffle, and the turns of a long conversation
    are distributed across all tasks.
    """
    event_log = events.select(
        "conv_id", "turn", "seq", "event", "role", sanitize_text()
    )
    is_delta = F.col("event") == DELTA
    turns = (
        event_log.filter(F.col("event").isin(DELTA, *RESET_EVENTS))
        .groupBy("conv_id", "turn")
        .agg(
            F.max(F.when(F.col("role").isNotNull(), F.struct("seq", "role"))).alias(
                "named"
            ),
            F.max(F.when(~is_delta, F.struct("seq", "event", "text"))).alias("restart"),
            F.sort_array(
                F.collect_set(F.when(is_delta, F.struct("seq", "text")))
            ).alias("deltas"),
        )
    )
    deltas_since_reset = F.expr(
        "filter(deltas, delta -> restart.seq IS NULL OR delta.seq >= restart.seq).text"
    )
    return turns.filter(~F.col("restart.event").eqNullSafe(DELETE)).select(
        "conv_id",
        "turn",
        F.coalesce("named.role", F.lit("")).alias("role"),
        F.concat_ws("", "restart.text", deltas_since_reset).alias("text"),
    )


def render_conversations(
    messages: DataFrame,
    loss_roles: Sequence[str] = ("assistant",),
    page: Column | None = None,
) -> DataFrame:
    """Render the turns from ``replay_events`` in order, using the chat template.

    Returns ``conv_id, page, text, loss_spans``. ``loss_spans`` holds the ``start`` and exclusive
    ``end``, in code points, of each message whose role is in ``loss_roles``. By default, each
    conversation is a single row on page 0. For conversations too large for one row, pass an
    expression over ``turn`` as ``page``: the pages are rendered by different tasks, and their texts
    concatenate to the full conversation.
    """
    turn_struct = F.struct(
        "turn",
        F.concat(
            F.lit(TURN_START), F.url_encode(sanitize_text("role")), F.lit("\n")
        ).alias("head"),
        escape_control_tokens(sanitize_text()).alias("body"),
        F.col("role").isin(*loss_roles).alias("has_loss"),
    )
    pages = messages.groupBy(
        "conv_id", (F.lit(0) if page is None else page).alias("page")
    )
    turns = F.col("turns")
    rendered = F.transform(
        turns, lambda turn: F.concat(turn.head, turn.body, F.lit(TURN_END))
    )

    def build_loss_spans(offsets: Column) -> Column:
        def build_turn_span(turn: Column, i: Column) -> Column:
            body_span = span(
                offsets[i] + F.length(turn.head), offsets[i + 1] - len(TURN_END)
            )
            return F.when(turn.has_loss, body_span)

        return F.array_compact(F.transform(turns, build_turn_span))

    return pages.agg(F.sort_array(F.collect_list(turn_struct)).alias("turns")).select(
        "conv_id",
        "page",
        F.array_join(rendered, "").alias("text"),
        bind_once(prefix_scan(F.transform(rendered, F.length)), build_loss_spans).alias(
            "loss_spans"
        ),
    )


def parse_conversation(text: ColumnOrName) -> Column:
    """Parse a rendered conversation into an array of ``role, text`` structs."""
    roles, bodies = (
        F.regexp_extract_all(text, F.lit(TURN_PATTERN), group) for group in (1, 2)
    )
    return F.zip_with(
        roles,
        bodies,
        lambda role, body: F.struct(
            F.url_decode(role).alias("role"), unescape(body).alias("text")
        ),
    )


def extract_loss_texts(text: ColumnOrName, loss_spans: ColumnOrName) -> Column:
    """Extract the unescaped texts covered by a rendered conversation's loss mask."""
    return F.transform(extract_substrings(text, loss_spans), unescape)


def escape_control_tokens(text: ColumnOrName) -> Column:
    """Escape control tokens by inserting an extra backslash between ``<`` and ``|``."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: ColumnOrName) -> Column:
    """Reverse ``escape_control_tokens``."""
    return F.regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")
