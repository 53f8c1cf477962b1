"""Pack conversations into prefix trees so that shared leading turns are emitted, and trained on, once per pack.

Sorting conversations by their turns is equivalent to a depth-first traversal of the global prefix tree. The sort
uses range partitioning, so a skewed prefix, such as a system prompt shared by a third of the table, is spread
across tasks. Each task keeps only its current pack in memory. Pack boundaries depend on the partitioning, but the
packed conversations do not. Conversations with no shared prefix are detected up front by hashing their first
turn, and skip the sort.

Each turn is formatted as ``<|im_start|>role\\ntext<|im_end|>\\n``. Text that resembles a control token is escaped
with one backslash after its ``<``, and roles are percent-encoded. Both encodings are reversible and prevent the
input from injecting a turn.

Null texts and roles are treated as empty strings. Turns are ordered by ``turn``, nulls last, with ties broken by
role and text. Duplicate rows are kept, and rows with a null ``conv_id`` form one conversation. Nothing is
truncated: a conversation over the token budget produces an oversized pack, and one with more than ``max_turns``
turns is split into segments, each an independent path. Other columns are ignored, and empty input yields no packs.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopline.functions.columns import with_sql_columns, aliased_exprs, require_columns
from hoopline.llm.bpe import Tokenizer
from hoopline.llm.expressions import with_columns_evaluated_once, sql_string
from hoopline.llm.row_streams import map_rows
from hoopline.operators.sequences import HistorySpec, with_history
from hoopline.operators.skew import join_lookup
from hoopline.sources.workspace import stage

TURN_START, TURN_END = CONTROL_TOKENS = ("<|im_start|>", "<|im_end|>")

PACK_SCHEMA = """
    token_ids array<int>, position_ids array<int>, loss_mask array<boolean>,
    nodes array<struct<start: int, end: int, ancestors: array<struct<start: int, end: int>>, shared_by: int>>,
    members array<struct<conv_id: long, segment: long, whole: boolean, last_node: int>>"""

_DIGEST_SCHEMA = """
    conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"""

# Lookahead matching the remainder of a control token, whether or not it is already escaped.
_CONTROL_TOKEN_LOOKAHEAD = r"(?=\\*+\|\w++\|>)"
_TURNS_IN_RANGE_KEY = 16


@dataclass(frozen=True)
class PackSettings:
    """Packing limits and the role to train on.

    A pack is flushed at ``max_tokens`` tokens or ``max_members`` conversations; the next repeats any shared prefix.
    """

    max_tokens: int = 16_384
    max_members: int = 1024
    max_turns: int = 2048
    trained_role: str = "assistant"


def pack_conversations(
    turns: DataFrame, tokenizer: Tokenizer, settings: PackSettings = PackSettings()
) -> DataFrame:
    """Return one ``PACK_SCHEMA`` row per prefix tree. The tokenizer must be loaded with ``CONTROL_TOKENS``.

    Each node is one turn spanning ``[start, end)``. Its tokens attend to earlier tokens in the node and to the
    ``ancestors`` intervals, and keep the ``position_ids`` they would have in the unpacked conversation.
    ``loss_mask`` covers exactly the texts of the trained role; weight each node by ``shared_by`` to reproduce the
    loss of the unpacked conversations. Each entry in ``members`` is the path from the root to its ``last_node``.
    """
    require_columns(turns, ["conv_id", "turn", "role", "text"], "conversations")
    if not set(CONTROL_TOKENS) <= tokenizer.special_ids.keys():
        raise ValueError(
            f"the tokenizer lacks the special tokens {', '.join(CONTROL_TOKENS)}"
        )
    segments = _split_into_segments(turns, settings.max_turns)
    paths = with_sql_columns(
        segments.filter("related"),
        path="transform(turns, it -> xxhash64(it.role, it.text))",
    )
    partitioned = paths.repartitionByRange(
        F.slice("path", 1, _TURNS_IN_RANGE_KEY),
        F.xxhash64("path"),
        "conv_id",
        "segment",
    )
    depth_first = partitioned.sortWithinPartitions("path", "conv_id", "segment").drop(
        "path"
    )
    ordered_segments = depth_first.unionByName(segments.filter("NOT related")).drop(
        "related"
    )
    return map_rows(
        ordered_segments,
        lambda rows: _build_packs(rows, tokenizer, settings),
        PACK_SCHEMA,
    )


def unpack_conversations(packs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Reconstruct each segment from the tokens that its last turn attends to.

    The result has ``conv_id``, ``segment``, ``whole``, the ``formatted`` text, ``turns`` with the original roles
    and texts, and ``loss_text``, the concatenated text covered by the loss mask.
    """

    def gather_path_sql(column: str) -> str:
        return f"flatten(transform(path.spans, span -> slice({column}, span.start + 1, span.end - span.start)))"

    last_node = "nodes[member.last_node]"
    spans = f"array_append({last_node}.ancestors, struct({last_node}.start AS start, {last_node}.end AS end))"
    paths = f"transform(members, member -> struct(member, {spans} AS spans))"
    member_struct = f"struct(path.member AS member, {gather_path_sql('token_ids')} AS ids, {gather_path_sql('loss_mask')} AS mask)"
    members = packs.selectExpr(f"inline(transform({paths}, path -> {member_struct}))")
    # Keep the end-of-turn token after each trained text as a delimiter, so each text is unescaped separately.
    loss_ids = F.expr("filter(ids, (id, i) -> mask[i] OR get(mask, i - 1))")
    decoded = members.select(
        "member.*",
        tokenizer.decode(F.col("ids")).alias("formatted"),
        tokenizer.decode(loss_ids).alias("trained"),
    )
    turn_pattern = sql_string(
        f"(?s){re.escape(TURN_START)}(.*?)\n(.*?){re.escape(TURN_END)}\n"
    )
    loss_texts = f"split(trained, {sql_string(re.escape(TURN_END))})"
    unescaped_columns = aliased_exprs(
        turns=f"""zip_with(regexp_extract_all(formatted, {turn_pattern}, 1), regexp_extract_all(formatted, {turn_pattern}, 2),
            (role, text) -> struct(url_decode(role) AS role, {_unescape_control_tokens('text')} AS text))""",
        loss_text=f"array_join(transform({loss_texts}, text -> {_unescape_control_tokens('text')}), '')",
    )
    return decoded.select(
        "conv_id", "segment", "whole", "formatted", *unescaped_columns
    )


def digest_conversations(segments: DataFrame) -> DataFrame:
    """Compute per-conversation sizes and SHA-256 digests from the output of ``unpack_conversations``.

    Use these to validate packs against their source. Unsplit conversations are hashed before the shuffle. Only
    the texts of split conversations are shuffled, and these are hashed incrementally.
    """
    transcript = (
        "array_join(transform(turns, it -> concat(it.role, '\\n', it.text, '\\n')), '')"
    )
    parts = with_columns_evaluated_once(
        segments, transcript=transcript, trained="loss_text"
    ).select(
        "conv_id",
        "segment",
        *aliased_exprs(
            n_turns="size(turns)",
            loss_chars="length(trained)",
            formatted_chars="length(formatted)",
        ),
        *aliased_exprs(
            turns_sha256="if(whole, sha2(transcript, 256), NULL)",
            transcript="if(whole, '', transcript)",
        ),
        *aliased_exprs(
            loss_sha256="if(whole, sha2(trained, 256), NULL)",
            trained="if(whole, '', trained)",
        ),
    )
    sorted_parts = parts.repartition("conv_id").sortWithinPartitions(
        "conv_id", "segment"
    )
    return map_rows(sorted_parts, _merge_segment_digests, _DIGEST_SCHEMA)


def _escape_control_tokens(text: str) -> str:
    pattern = "<" + _CONTROL_TOKEN_LOOKAHEAD
    replacement = r"<\\"
    return f"regexp_replace({text}, {sql_string(pattern)}, {sql_string(replacement)})"


def _unescape_control_tokens(text: str) -> str:
    pattern = r"<\\" + _CONTROL_TOKEN_LOOKAHEAD
    return f"regexp_replace({text}, {sql_string(pattern)}, '<')"


def _split_into_segments(turns: DataFrame, max_turns: int) -> DataFrame:
    """Collect each conversation's escaped ``turns``, in order, into rows of at most ``max_turns`` turns.

    A segment is ``related`` if it may share a prefix. A marker row sorted after the turns flags this to avoid a join.
    """
    normalized_columns = aliased_exprs(
        conv_id="bigint(conv_id)", role="coalesce(role, '')", text="coalesce(text, '')"
    )
    normalized = turns.select(
        *normalized_columns, "turn", *aliased_exprs(unnumbered="turn IS NULL")
    )
    markers = with_sql_columns(
        _find_shared_prefix_conversations(normalized), marker="true"
    )
    with_markers = with_sql_columns(normalized, marker="false").unionByName(
        markers, allowMissingColumns=True
    )
    sort_keys = ["marker", "unnumbered", "turn", "role", "text"]
    numbered = with_history(
        with_markers,
        ["conv_id"],
        sort_keys,
        HistorySpec(position="place"),
        sized_like=normalized,
    )
    turn_struct = f"if(marker, NULL, struct(place, url_encode(role) AS role, {_escape_control_tokens('text')} AS text))"
    is_whole = f"max(if(marker, place, place + 1)) < {max_turns}"
    aggregates = aliased_exprs(
        turns=f"sort_array(collect_list({turn_struct}))",
        whole=is_whole,
        related=f"bool_or(marker) OR NOT {is_whole}",
    )
    return (
        numbered.groupBy("conv_id", *aliased_exprs(segment=f"place div {max_turns}"))
        .agg(*aggregates)
        .filter("size(turns) > 0")
    )


def _find_shared_prefix_conversations(turns: DataFrame) -> DataFrame:
    """Return each ``conv_id`` whose first turn, or any turn tied for first, also starts another conversation."""
    hashed = stage(
        turns.select("conv_id", "turn", *aliased_exprs(said="xxhash64(role, text)"))
    )
    min_turns = hashed.groupBy("conv_id").agg(*aliased_exprs(turn="min(turn)"))
    first_turn_hashes = (
        join_lookup(
            hashed, min_turns, ["conv_id", "turn"], "left_semi", match_nulls=True
        )
        .drop("turn")
        .distinct()
    )
    shared_hashes = first_turn_hashes.groupBy("said").count().filter("count > 1")
    return (
        join_lookup(first_turn_hashes, shared_hashes, ["said"], "left_semi")
        .select("conv_id")
        .distinct()
    )


@dataclass(frozen=True)
class _Turn:
    key: tuple[str, str]
    token_ids: np.ndarray
    loss_mask: np.ndarray


class _PrefixTreePack:
    """A prefix tree built depth first: each path reuses a prefix of the previous one and appends its remaining turns."""

    def __init__(self) -> None:
        self.size = 0
        self.members: list[dict] = []
        self._nodes: list[dict] = []
        self._path: list[int] = []
        self._columns: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def add(self, member: dict, turns: list[_Turn], prefix_len: int) -> None:
        del self._path[prefix_len:]
        for turn in turns[len(self._path) :]:
            self._grow(turn)
        for node_index in self._path:
            self._nodes[node_index]["shared_by"] += 1
        self.members.append({**member, "last_node": self._path[-1]})

    def row(self) -> dict:
        arrays = dict(
            zip(
                ("token_ids", "position_ids", "loss_mask"),
                map(np.concatenate, zip(*self._columns)),
            )
        )
        return {**arrays, "nodes": self._nodes, "members": self.members}

    def _grow(self, turn: _Turn) -> None:
        ancestors = (
            self._visible_from(self._nodes[self._path[-1]]) if self._path else []
        )
        offset = sum(end - start for start, end in ancestors)
        length = len(turn.token_ids)
        self._columns.append(
            (
                turn.token_ids,
                np.arange(offset, offset + length, dtype=np.int32),
                turn.loss_mask,
            )
        )
        self._path.append(len(self._nodes))
        self._nodes.append(
            {
                "start": self.size,
                "end": self.size + length,
                "ancestors": ancestors,
                "shared_by": 0,
            }
        )
        self.size += length

    @staticmethod
    def _visible_from(node: dict) -> list[tuple[int, int]]:
        """Return the token intervals of a node and its ancestors, merging adjacent intervals."""
        intervals = node["ancestors"]
        if intervals and intervals[-1][1] == node["start"]:
            return [*intervals[:-1], (intervals[-1][0], node["end"])]
        return [*intervals, (node["start"], node["end"])]


def _build_packs(
    conversations: Iterator[dict], tokenizer: Tokenizer, settings: PackSettings
) -> Iterator[dict]:
    codec = tokenizer.codec()
    start_ids = codec.encode(TURN_START)
    end_ids = codec.encode(f"{TURN_END}\n")

    def tokenize_turn(role: str, text: str) -> _Turn:
        parts = [
            start_ids,
            codec.encode_ordinary(f"{role}\n"),
            codec.encode_ordinary(text),
            end_ids,
        ]
        mask = np.repeat(
            [False, False, role == settings.trained_role, False],
            [len(part) for part in parts],
        )
        return _Turn((role, text), np.concatenate(parts), mask)

    pack, turns = _PrefixTreePack(), []
    for conversation in conversations:
        keys = [(turn["role"], turn["text"]) for turn in conversation.pop("turns")]
        mismatches = (
            depth
            for depth, (turn, key) in enumerate(zip(turns, keys))
            if turn.key != key
        )
        prefix_len = next(mismatches, min(len(turns), len(keys)))
        turns[prefix_len:] = [tokenize_turn(*key) for key in keys[prefix_len:]]
        n_new_tokens = sum(len(turn.token_ids) for turn in turns[prefix_len:])
        is_full = len(pack.members) >= settings.max_members or (
            n_new_tokens and pack.size + n_new_tokens > settings.max_tokens
        )
        if pack.members and (is_full or not prefix_len):
            yield pack.row()
            pack = _PrefixTreePack()
        pack.add(conversation, turns, prefix_len)
    if pack.members:
        yield pack.row()


def _merge_segment_digests(parts: Iterator[dict]) -> Iterator[dict]:
    for conv_id, segments in groupby(parts, itemgetter("conv_id")):
        sizes = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0)
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        for segment in segments:
            sizes = {name: size + segment[name] for name, size in sizes.items()}
            turns_hash.update(segment["transcript"].encode())
            loss_hash.update(segment["trained"].encode())
        yield {
            "conv_id": conv_id,
            "turns_sha256": segment["turns_sha256"] or turns_hash.hexdigest(),
            "loss_sha256": segment["loss_sha256"] or loss_hash.hexdigest(),
            **sizes,
        }
