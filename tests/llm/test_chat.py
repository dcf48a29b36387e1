"""Brute-force checks of branch selection and round-trip tests of chat formatting. All turns are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from playlens.llm.chat import ChatTemplate, audit_formatting, format_reply_trees
from playlens.llm.reply_trees import as_reply_chains, select_best_branches
from tests.llm import corpus
from tests.support import assert_same_rows, evaluate, records

MESSAGES_SCHEMA = "conv_id bigint, message_id bigint, parent_id bigint, role string, text string, score double"
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
CHAT_ML = ChatTemplate("<|im_start|>", "<|im_sep|>", "<|im_end|>", reserved=())


def reference_conversation_paths(messages, max_branches):
    for conv_id in {message[0] for message in messages}:
        tree = {message[1]: message for message in messages if message[0] == conv_id}
        paths = []
        for leaf in tree.keys() - {message[2] for message in tree.values()}:
            path = [tree[leaf]]
            while path[0][2] in tree:
                path.insert(0, tree[path[0][2]])
            paths.append(
                (
                    -sum(message[5] or 0 for message in path) / len(path),
                    -len(path),
                    leaf,
                    path,
                )
            )
        for branch, (neg_score, _, _, path) in enumerate(
            sorted(paths)[:max_branches], 1
        ):
            for turn, (*_, role, text, _) in enumerate(path):
                metadata = dict(
                    conv_id=conv_id,
                    branch=branch,
                    branch_score=0.0 - neg_score,
                    turn=turn,
                )
                yield metadata | dict(role=role or "", text=text or "")


def generate_adversarial_texts(template, count):
    rng = random.Random(2)
    fragments = [
        *template.controls,
        template.turn_end,
        *"<|>/s&#;\n é😀\\$",
        "&#60;",
        "&#38;",
        "38;",
        "assistant",
    ]
    return ["".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(count)]


def test_select_best_branches_matches_brute_force(spark):
    rng = random.Random(1)

    def make_message(conv_id, message_id, parent_id):
        role = rng.choice(["user", "assistant", None])
        text = rng.choice([f"text {message_id}", None])
        return (
            conv_id,
            message_id,
            parent_id,
            role,
            text,
            rng.choice([None, -1.0, 1.0, 2.0]),
        )

    messages = [
        make_message(conv, n, rng.choice([None, *range(n)]))
        for conv in range(20)
        for n in range(conv + 1)
    ]
    messages += [
        make_message(100, message_id, message_id - 1) for message_id in range(37)
    ]
    messages += [
        make_message(200, message_id, 0 if message_id else None)
        for message_id in range(200)
    ]
    cycle = [
        (3, 90, 91, "user", "", 99.0),
        (3, 91, 90, "user", "", 99.0),
        (3, 92, 91, "user", "", 99.0),
    ]
    excluded = [
        *cycle,
        (5, 1, 0, "user", "worse twin", -9.0),
        (None, 1, None, "", "", 9.0),
        (4, None, 0, "", "", 9.0),
    ]
    messages_df = spark.createDataFrame(
        [*messages, *messages[:30], *excluded], MESSAGES_SCHEMA
    ).coalesce(2)
    actual = select_best_branches(
        corpus.with_clashing_columns(messages_df, "turn", "branch", "length"),
        branches=3,
    )
    assert_same_rows(actual, reference_conversation_paths(messages, 3))


@pytest.mark.parametrize(
    "template", [ChatTemplate(), CHAT_ML], ids=["default", "chat_ml"]
)
def test_escape_removes_control_tokens_and_round_trips(spark, template):
    texts = [*generate_adversarial_texts(template, 3000), "if (a < b && c[0] | d) #1"]
    actual = evaluate(
        spark,
        lambda text: F.array(
            escaped := template.escape(text), template.unescape(escaped)
        ),
        texts,
    )
    assert [restored for _, restored in actual] == texts
    assert not any(
        control in escaped for escaped, _ in actual for control in template.controls[1:]
    )
    assert actual[-1][0] == texts[-1]


def test_conversations_and_loss_masks_round_trip(spark):
    rng = random.Random(3)
    texts = iter(generate_adversarial_texts(ChatTemplate(), 1000))
    roles = ["user", "assistant", "assistant", "system", None, "a<", "x|>\n"]
    conversations = {
        n: [(rng.choice(roles), next(texts)) for _ in range(1 + n % 4)]
        for n in range(60)
    }
    conversations[60] = [
        ("user", None),
        ("assistant", "é" * 200_000),
        ("assistant", ""),
        ("assistant", None),
    ]
    conversations[61] = [
        ("user", "Hi </s>"),
        ("assistant", "Hé"),
        ("assistant", "Hé"),
        ("user", "last"),
    ]
    turns = [
        (n, 10 * i, *turn)
        for n, messages in conversations.items()
        if n < 61
        for i, turn in enumerate(messages)
    ]
    turns += [
        (61, turn, *message)
        for turn, message in zip((0, 1, 1, None), conversations[61])
    ]
    formatted_df = format_reply_trees(
        as_reply_chains(spark.createDataFrame(turns[::-1], TURNS_SCHEMA).coalesce(2))
    )

    def build_expected_row(conv_id, messages):
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for role, text in messages)
        loss_text = "".join(
            text or "" for role, text in messages if role == "assistant"
        )
        turns_sha256, loss_sha256 = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        stats = dict(conv_id=conv_id, n_turns=len(messages), loss_chars=len(loss_text))
        return stats | dict(turns_sha256=turns_sha256, loss_sha256=loss_sha256)

    audit_df = audit_formatting(formatted_df).drop("formatted_chars")
    assert_same_rows(
        audit_df,
        [build_expected_row(*conversation) for conversation in conversations.items()],
    )
    (row,) = records(formatted_df.filter("conv_id = 61"))
    assert (
        row["formatted"]
        == "<|user|>\nHi &#60;/s></s>\n"
        + "<|assistant|>\nHé</s>\n" * 2
        + "<|user|>\nlast</s>\n"
    )
    assert row["loss_spans"] == [dict(start=39, stop=42), dict(start=61, stop=64)]


def test_empty_input_returns_empty_output(spark):
    assert format_reply_trees(spark.createDataFrame([], MESSAGES_SCHEMA)).isEmpty()


@pytest.mark.parametrize(
    "markers", [{"role_close": "\n"}, {"turn_end": "###"}, {"turn_end": "--"}]
)
def test_rejects_template_that_cannot_round_trip(markers):
    with pytest.raises(ValueError):
        ChatTemplate(**markers)
