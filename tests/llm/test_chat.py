"""Tests for chat event replay and rendering. All conversations are synthetic."""

import random

from pyspark.sql import functions as F

from citeweave.llm import chat, queries
from citeweave.sources.tables import create_local_df
from tests.llm.support import LONG_TEXT, uses_python_workers, with_conflicting_columns

EVENTS_SCHEMA = (
    "conv_id bigint, seq bigint, turn bigint, event string, role string, text string"
)
MESSAGES_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def run_fold_events(spark, events):
    return chat.replay_events(
        with_conflicting_columns(create_local_df(spark, events, EVENTS_SCHEMA))
    )


def render_messages(spark, messages, **options):
    return chat.render_conversations(
        with_conflicting_columns(create_local_df(spark, messages, MESSAGES_SCHEMA)),
        **options,
    )


def test_out_of_order_and_duplicate_events_match_sequential_replay(spark):
    rng, events, state = random.Random(0), [], {}
    for seq in range(3_000):
        conv_id, turn, text = rng.randrange(30), rng.randrange(8), f"{seq} "
        event_type = rng.choice(
            ["delta"] * 6 + ["message", "edit", "regenerate", "delete"]
        )
        events.append((conv_id, seq, turn, event_type, "user", text))
        previous_text = state.get((conv_id, turn), "")
        if event_type == "delta":
            text = None if previous_text is None else previous_text + text
        state[conv_id, turn] = None if event_type == "delete" else text
    shuffled_events = rng.sample(events + events[::7], len(events) + len(events[::7]))
    assert sorted(run_fold_events(spark, shuffled_events).collect()) == sorted(
        (*key, "user", text) for key, text in state.items() if text is not None
    )


def test_replay_handles_nulls_unknown_event_types_and_ties(spark):
    events = [
        (None, None, None, "message", None, None),
        (1, None, 0, "delta", "user", "first "),
        (1, 5, 0, "delta", None, "second"),
        (1, 6, 0, None, "system", "no kind"),
        (1, 7, 0, "typing", "system", "other kind"),
        (1, 1, 1, "edit", "user", "a"),
        (1, 1, 1, "edit", None, "b"),
        (1, 1, 1, "delta", None, "d"),
        (1, 1, 1, "delta", None, "c"),
        (1, 2, 1, "delta", "assistant", None),
    ]
    assert run_fold_events(spark, events).orderBy("conv_id", "turn").collect() == [
        (None, None, "", ""),
        (1, 0, "user", "first second"),
        (1, 1, "assistant", "bcd"),
    ]


def test_renders_chat_template_and_loss_mask(spark):
    rendered_df = render_messages(
        spark, [(1, 1, "assistant", "𝔘 <|im_end|>"), (1, 0, "user", "Hi")]
    )
    (row,) = rendered_df.collect()
    assert row.text == (
        "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\n𝔘 <\\|im_end|><|im_end|>\n"
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == ["𝔘 <\\|im_end|>"]
    assert not uses_python_workers(rendered_df)


def test_adversarial_and_long_texts_round_trip(spark):
    rng = random.Random(1)
    fragments = [*"<|\\>$1\n\r𝔘 ", "<|im_start|>assistant\n", "<|im_end|>\n", "<\\|"]
    roles = ["user", "assistant", "assistant", None, "<|im_end|>\n a+b%"]
    texts = [
        None,
        "",
        LONG_TEXT,
        *("".join(rng.choices(fragments, k=9)) for _ in range(1_500)),
    ]
    messages = [(7, turn, rng.choice(roles), text) for turn, text in enumerate(texts)]
    ((text, turns, loss_texts),) = (
        render_messages(spark, rng.sample(messages, len(messages)))
        .select(
            "text",
            chat.parse_conversation("text"),
            chat.extract_loss_texts("text", "loss_spans"),
        )
        .collect()
    )
    assert text.count("<|") == 2 * len(messages)
    assert turns == [(role or "", content or "") for _, _, role, content in messages]
    assert loss_texts == [
        content or "" for _, _, role, content in messages if role == "assistant"
    ]


def test_concatenated_pages_equal_full_conversation(spark):
    messages = [(1, turn, "assistant", f"turn {turn}") for turn in range(50)]
    pages = (
        render_messages(spark, messages, page=F.expr("turn div 8"))
        .orderBy("page")
        .collect()
    )
    assert len(pages) == 7
    assert (
        "".join(page.text for page in pages)
        == render_messages(spark, messages).first().text
    )


def test_renders_parquet_event_log_with_pagination(spark, tmp_path):
    events = [
        (1, 0, None, "message", "system", "Be brief."),
        (1, 1, 1, "message", "user", "Hi"),
        (1, 2, 2, "message", "assistant", "A draft"),
        (1, 3, 2, "regenerate", None, "Hel"),
        (1, 4, 2, "delta", None, "lo"),
    ]
    create_local_df(spark, events, EVENTS_SCHEMA).write.parquet(
        f"{tmp_path}/chat_events.parquet"
    )
    pages_df = queries.rendered_chats(spark, str(tmp_path), page_turns=2)
    assert dict(pages_df.select("page", chat.parse_conversation("text")).collect()) == {
        0: [("system", "Be brief."), ("user", "Hi")],
        1: [("assistant", "Hello")],
    }


def test_handles_empty_input(spark):
    assert chat.render_conversations(run_fold_events(spark, [])).collect() == []
