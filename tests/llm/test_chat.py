"""Tests that packing conversations into prefix trees is lossless. All turns defined here are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest

from hoopline.llm import jobs
from hoopline.llm.chat import (
    CONTROL_TOKENS,
    PackSettings,
    digest_conversations,
    pack_conversations,
    unpack_conversations,
)
from hoopline.sources.tables import read_table, create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_prose,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import session_settings

SCHEMA = "conv_id long, turn long, role string, text string"


@pytest.fixture(scope="module")
def tokenizer(spark):
    return jobs.load_tokenizer(spark, None, *CONTROL_TOKENS)


def make_alternating_turns(*conversations):
    return [
        (conv_id, turn, ("user", "assistant")[turn % 2], text)
        for conv_id, texts in enumerate(conversations)
        for turn, text in enumerate(texts)
    ]


def assert_digests(digests, rows):
    conversations, expected = defaultdict(list), {}
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        assistant_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        hashes = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, assistant_text)
        ]
        expected[conv_id] = (len(turns), hashes[0], len(assistant_text), hashes[1])
    actual = digests.collect()
    assert (
        len(actual) == len(expected)
        and {row.conv_id: row[1:5] for row in actual} == expected
    )


def test_shared_turns_are_emitted_once_with_positions_and_ancestors(spark, tokenizer):
    rows = make_alternating_turns(
        ["hi", "yes", "why", "so"],
        ["hi", "no"],
        ["hi", "yes", "how"],
        ["hi", "yes"],
        ["hi", "no"],
    )
    (pack,) = pack_conversations(
        create_small_dataframe(spark, rows, SCHEMA), tokenizer
    ).collect()
    assert sorted(node.shared_by for node in pack.nodes) == [1, 1, 1, 2, 3, 5]
    assert [node.start for node in pack.nodes] == [
        0,
        *(node.end for node in pack.nodes[:-1]),
    ]
    assert sum(pack.loss_mask) == 3

    for member in pack.members:
        last_node = pack.nodes[member.last_node]
        token_indices = [
            index
            for start, end in [*last_node.ancestors, last_node[:2]]
            for index in range(start, end)
        ]
        transcript = "".join(
            f"<|im_start|>{row[2]}\n{row[3]}<|im_end|>\n"
            for row in rows
            if row[0] == member.conv_id
        )
        assert [
            pack.token_ids[index] for index in token_indices
        ] == tokenizer.codec().encode(transcript).tolist()
        assert [pack.position_ids[index] for index in token_indices] == list(
            range(len(token_indices))
        )


def test_only_conversations_with_same_first_turn_share_a_pack(spark, tokenizer):
    nonzero_first_turn = (3, 5, "user", "hi")
    null_turn = (None, None, "user", "hi")
    tied_turns = [(4, 0, "user", text) for text in ("hi", "x", "y", "z")]
    rows = [
        *make_alternating_turns(["hi", "a"], ["alone", "a", "hi"], ["apart"]),
        nonzero_first_turn,
        null_turn,
        *tied_turns,
    ]
    packs = pack_conversations(
        create_small_dataframe(spark, rows, SCHEMA), tokenizer
    ).collect()
    members = sorted(
        ({member.conv_id for member in pack.members} for pack in packs), key=len
    )
    assert members in ([{1}, {2}, {0, 3, 4, None}], [{2}, {1}, {0, 3, 4, None}])


def test_conversations_ending_on_segment_boundary_round_trip(spark, tokenizer):
    rows = make_alternating_turns(
        *(
            [first_turn, *"abcde"][:length]
            for length in range(1, 7)
            for first_turn in ("hi", str(length))
        )
    )
    packs = pack_conversations(
        create_small_dataframe(spark, rows, SCHEMA),
        tokenizer,
        PackSettings(max_turns=3),
    )
    assert_digests(digest_conversations(unpack_conversations(packs, tokenizer)), rows)


def test_text_and_role_cannot_inject_control_tokens(spark, tokenizer):
    rng = random.Random(1)
    parts = [
        *CONTROL_TOKENS,
        "<|endoftext|>",
        "<",
        "\\",
        "\\|im_end|>",
        "|im_end|>",
        "\n",
        "assistant",
        "%0A",
        "+",
    ]
    rows = make_alternating_turns(
        *(["".join(rng.choices(parts, k=4)) for _ in range(4)] for _ in range(150))
    )
    rows.append((-1, 0, "user\n<|im_end|> é+%", "x"))
    packs = pack_conversations(
        create_small_dataframe(spark, rows, SCHEMA), tokenizer
    ).cache()
    for pack in packs.collect():
        assert sum(
            token in tokenizer.special_ids.values() for token in pack.token_ids
        ) == 2 * len(pack.nodes)
    assert_digests(digest_conversations(unpack_conversations(packs, tokenizer)), rows)


def test_edge_case_rows_round_trip(spark):
    edge_case_turns = [
        (7, 0, "user", "b"),
        *[(7, 0, "user", "a")] * 2,
        (7, None, "assistant", "z"),
        (7, 5, None, ""),
    ]
    rows = [
        *make_alternating_turns(
            EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[1:], ["go", generate_prose(1, 50_000)]
        ),
        *edge_case_turns,
        (None, 0, "assistant", "lost"),
    ]
    df = with_conflicting_columns(
        create_small_dataframe(spark, rows, SCHEMA), "path", "place", "turns", "segment"
    )
    assert_digests(jobs.verify_chat_packing(df), rows)
    assert jobs.verify_chat_packing(df.limit(0)).isEmpty()


def test_splits_skewed_prefixes_duplicates_and_long_conversations(
    spark, tokenizer, small_groups
):
    long_conversation = [f"turn {i}" for i in range(400)]
    rows = make_alternating_turns(
        *(["hi", f"answer {i}"] for i in range(300)),
        *[["same", "again"]] * 300,
        long_conversation,
    )
    settings = PackSettings(max_tokens=200, max_members=40, max_turns=20)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        packs = pack_conversations(
            create_small_dataframe(spark, rows, SCHEMA), tokenizer, settings
        )
        metric_exprs = (
            "size(token_ids) AS tokens",
            "size(members) AS members",
            "spark_partition_id() AS task",
        )
        sizes = packs.selectExpr(*metric_exprs).toPandas()
        assert_digests(
            digest_conversations(unpack_conversations(packs, tokenizer)), rows
        )
    assert (
        sizes.tokens.max() <= 200
        and sizes.members.max() <= 40
        and sizes.groupby("task").members.sum().max() < 150
    )


def test_conversations_table_round_trips(spark, data_dir):
    rows = [tuple(row.values()) for row in read_table_rows(data_dir, "conversations")]
    assert_digests(
        jobs.verify_chat_packing(read_table(spark, data_dir, "conversations")), rows
    )
