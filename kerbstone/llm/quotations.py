"""Convert email-style threads, where replies quote earlier messages, into chat transcripts.

Quoted passages are hashed and joined to the messages they first appeared in, which yields a reply
tree per conversation. Quotes only match within a conversation, so a small conversation is shuffled
once and processed in a single task. A large one is never collected into one task: its passages are
matched with a distributed join, and its messages are ordered by list ranking on the tree's Euler
tour. Both paths produce the same rows.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    floor,
    format_string,
    get,
    inline,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    max_by,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_type

from kerbstone.operators.graphs import find_chain_ends
from kerbstone.operators.joins import lookup_join, broadcast_if_small
from kerbstone.operators.timeline import (
    Timeline,
    next_row,
    previous_non_null,
    row_number,
)
from kerbstone.session import checkpoint

# How a message's parent was inferred, ordered from strongest to weakest evidence.
LINK_TYPES = ("quote", "nested_quote", "order")
_BY_QUOTE, _BY_NESTED_QUOTE, _BY_ORDER = range(len(LINK_TYPES))

# Maximum conversation size for a single task, and the per-message overhead on top of its strings.
TASK_BYTES = 2**20
_MESSAGE_BYTES = 256

_QUOTE_PREFIX_PATTERN = re.compile(r"(?:[ \t]*>)*+")
_ATTRIBUTION_PATTERN = re.compile(
    r"\b(?:wrote|writes|schrieb|a écrit|escribió)\b[^:]{0,80}:\s*$"
)
_SENTENCE_END_PATTERN = re.compile(rb"[.!?]\s")
_NON_ASCII_PUNCTUATION_PATTERN = re.compile(r"[^\x00-\x7f\w]")
_PUNCTUATION_TO_SPACE = re.sub(rb"[^\w\x80-\xff]", b" ", bytes(range(256)))

_OUTLINE_COLUMNS = ("position", "depth", "turn", "parent_turn", "link")
_PASSAGES_TYPE = pa.list_(
    pa.struct(
        {
            "block": pa.int32(),
            "level": pa.int32(),
            "digest": pa.int64(),
            "chars": pa.int32(),
        }
    )
)
_REPLIES_TYPE = pa.list_(
    pa.struct(
        {
            "number": pa.int32(),
            "parent": pa.int32(),
            "link": pa.int32(),
            "depth": pa.int64(),
            "text": pa.string(),
        }
    )
)


class _Line(NamedTuple):
    level: int
    content: str
    # The raw line, including its quote prefix and any preceding attribution line.
    as_written: str


QuotedLines = list[_Line]


def thread_messages(messages: DataFrame, task_bytes: int = TASK_BYTES) -> DataFrame:
    """Thread ``messages`` (``conv_id``, ``turn``, ``role``, ``text``) and strip their quotes.

    A message's parent is the earlier message in the conversation that contributes the most text to
    its outermost matched quote; ties go to the later message. A passage is attributed to the first
    message that wrote it. Without a matched quote, the parent is inferred from nested quotes in
    other messages, falling back to the previous message. Adds ``parent_turn``, the ``link`` type,
    and zero-based ``depth`` and ``position``. Positions are depth-first, oldest reply first.

    A quoted block and its attribution line are removed only if one of its passages matches an
    earlier message. Quotes of external text, and prompts such as ">>>", are preserved.

    Duplicate rows are dropped. Distinct messages with the same turn are all kept, in deterministic
    order, and null turns sort last. Rows with a null ``conv_id`` form one conversation. Null text
    is treated as empty, long text is not truncated, and empty input returns no rows. Other columns
    are ignored. ``task_bytes`` affects only the execution strategy, never the result.
    """
    small_df, large_df = _split_by_size(messages, task_bytes)
    # A non-outer generator would make Spark infer a filter that builds the threads a second time.
    threaded = _thread_within_tasks(small_df).select("conv_id", inline_outer("thread"))
    return (
        threaded
        if large_df is None
        else threaded.unionByName(_thread_across_tasks(large_df))
    )


def format_conversations(
    messages: DataFrame, messages_per_part: int = 64, task_bytes: int = TASK_BYTES
) -> DataFrame:
    """Combine ``thread_messages`` and ``build_transcripts`` without reshuffling small threads."""
    small_df, large_df = _split_by_size(messages, task_bytes)
    part_starts = sequence(lit(1), size("thread"), lit(messages_per_part))
    parts = transform(
        part_starts, lambda start: F.slice("thread", start, messages_per_part)
    )
    formatted = _format_chatml(
        _thread_within_tasks(small_df).select(
            "conv_id", posexplode(parts).alias("part", "thread")
        )
    )
    if large_df is None:
        return formatted
    return formatted.unionByName(
        build_transcripts(_thread_across_tasks(large_df), messages_per_part)
    )


def build_transcripts(threaded: DataFrame, messages_per_part: int = 64) -> DataFrame:
    """Render the output of ``thread_messages`` as ChatML, splitting long conversations into parts.

    Returns ``conv_id``, ``part``, the ``outline`` of its messages and the ``transcript``. A null
    role is rendered as "unknown". ChatML markers in a message are escaped to prevent injected turns.
    """
    entry = struct(*_OUTLINE_COLUMNS, "role", "text")
    part = floor(col("position") / messages_per_part).alias("part")
    thread = sort_array(collect_list(entry)).alias("thread")
    return _format_chatml(threaded.groupBy("conv_id", part).agg(thread))


def parse_quote_levels(text: str | None) -> list[tuple[int, str]]:
    """Return each line's quote level and its content without the quote prefix.

    Fenced code is never treated as a quote. Attribution lines before a quote, such as
    "On Monday, Sam wrote:", are omitted.
    """
    return [(line.level, line.content) for line in _parse_lines(text)]


def _parse_lines(text: str | None) -> QuotedLines:
    lines: QuotedLines = []
    in_code_fence = False
    for line in (text or "").split("\n"):
        prefix = "" if in_code_fence else _QUOTE_PREFIX_PATTERN.match(line)[0]
        level, raw_text = prefix.count(">"), line
        in_code_fence ^= line.lstrip().startswith("```")
        if lines and level > lines[-1][0]:
            attribution_idx = -2 if len(lines) > 1 and not lines[-1][1].strip() else -1
            if _ATTRIBUTION_PATTERN.search(lines[attribution_idx][1]):
                raw_text = "\n".join(
                    [*(prev.as_written for prev in lines[attribution_idx:]), line]
                )
                del lines[attribution_idx:]
        lines.append(_Line(level, line[len(prefix) :], raw_text))
    return lines


def _format_chatml(parts: DataFrame) -> DataFrame:
    """Render each ``thread``, the ordered messages of one conversation ``part``, as ChatML."""

    def escape_markers(text: Column) -> Column:
        return replace(text, lit("<|im_"), lit("< |im_"))

    def render_message(message: Column) -> Column:
        role = regexp_replace(coalesce(message.role, lit("unknown")), r"\s", "_")
        template = "<|im_start|>%s\n%s<|im_end|>\n"
        return format_string(
            template, escape_markers(role), escape_markers(message.text)
        )

    return parts.select(
        "conv_id",
        col("part").cast("long"),
        transform("thread", lambda message: message.dropFields("role", "text")).alias(
            "outline"
        ),
        array_join(transform("thread", render_message), "").alias("transcript"),
    )


def _split_by_size(
    messages: DataFrame, task_bytes: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split messages by conversation size into (small, large); large is None if there are none."""
    messages = messages.select("conv_id", "turn", "role", "text")
    row_bytes = (
        sum(zeroifnull(octet_length(name)) for name in ("role", "text"))
        + _MESSAGE_BYTES
    )
    sizes = messages.groupBy(col("conv_id").alias("large_id")).agg(
        F.sum(row_bytes).alias("bytes")
    )
    large_ids = broadcast_if_small(
        sizes.where(col("bytes") > task_bytes).select("large_id")
    )
    if large_ids.isEmpty():
        return messages, None
    is_large = col("conv_id").eqNullSafe(col("large_id"))
    return messages.join(large_ids, is_large, "left_anti"), messages.join(
        large_ids, is_large, "left_semi"
    )


def _link_type_name(parent: Column, link: Column) -> Column:
    return when(parent.isNotNull(), lit(list(LINK_TYPES))[link]).alias("link")


def _message_sort_key() -> Column:
    """Build the sort key for messages within a conversation; only duplicate rows share a key."""
    fields = ("turn", "role", "text")
    tiebreak = xxhash64(*fields, *map(isnull, fields)).alias("tiebreak")
    rank = coalesce("turn", lit(2**63 - 1)).alias("rank")
    return struct(rank, tiebreak, "turn").alias("place")


def _thread_within_tasks(messages: DataFrame) -> DataFrame:
    """Return one row per conversation, with its ``thread_messages`` rows in a ``thread`` array."""
    sorted_messages = sort_array(
        collect_set(struct(_message_sort_key(), "role", "text"))
    )
    thread_udf = arrow_udf(_thread_batch, from_arrow_type(_REPLIES_TYPE))

    def build_thread_entry(reply: Column, position: Column) -> Column:
        message, parent = (
            get("messages", reply[name]) for name in ("number", "parent")
        )
        return struct(
            position.cast("long").alias("position"),
            reply.depth.alias("depth"),
            message.place.turn.alias("turn"),
            parent.place.turn.alias("parent_turn"),
            _link_type_name(parent, reply.link),
            message.role.alias("role"),
            reply.text.alias("text"),
        )

    # Repartition first: map-side partial aggregation into arrays would not reduce the shuffle size.
    return (
        messages.repartition("conv_id")
        .groupBy("conv_id")
        .agg(sorted_messages.alias("messages"))
        .withColumn("replies", thread_udf("messages.text"))
        .select("conv_id", transform("replies", build_thread_entry).alias("thread"))
    )


def _thread_across_tasks(messages: DataFrame) -> DataFrame:
    keyed = messages.select(
        struct("conv_id").alias("chat"), _message_sort_key(), "role", "text"
    )
    hash_passages_udf = arrow_udf(_hash_passages_batch, from_arrow_type(_PASSAGES_TYPE))
    parsed = checkpoint(
        keyed.select("chat", "place", hash_passages_udf("text").alias("passages"))
    )
    matches = checkpoint(_match_quoted_passages(parsed))
    tree = checkpoint(_build_reply_tree(parsed, matches))
    linked_blocks = matches.groupBy("chat", "place").agg(
        collect_set("block").alias("linked")
    )
    return (
        tree.join(_compute_dfs_order(tree), ["chat", "place"])
        .join(keyed.dropDuplicates(["chat", "place"]), ["chat", "place"])
        .join(linked_blocks, ["chat", "place"], "left")
        .withColumn("text", arrow_udf(_strip_quotes_batch, "string")("text", "linked"))
        .select(
            "chat.conv_id",
            "position",
            "depth",
            "place.turn",
            col("parent.turn").alias("parent_turn"),
            _link_type_name(col("parent"), col("link")),
            "role",
            "text",
        )
    )


def _build_reply_tree(parsed: DataFrame, matches: DataFrame) -> DataFrame:
    """Return each message with its ``parent`` and ``link``, an index into ``LINK_TYPES``."""
    order_links = Timeline(["chat"], ["place"], parsed).scan(
        parsed.select("chat", "place").distinct(), parent=previous_non_null("place")
    )
    candidates = _resolve_quote_links(matches).unionByName(
        order_links.withColumn("link", lit(_BY_ORDER))
    )
    best_link = max_by(struct("parent", "link"), struct(-col("link"), "parent"))
    parents = candidates.groupBy("chat", "place").agg(best_link.alias("best"))
    return parents.select("chat", "place", "best.*")


def _match_quoted_passages(parsed: DataFrame) -> DataFrame:
    """Join each quoted passage to ``original``, the earlier message that first wrote it."""
    passages = parsed.select("chat", "place", inline("passages"))
    originals = (
        passages.where("level = 0")
        .groupBy("chat", "digest")
        .agg(F.min("place").alias("original"))
    )
    quoted = lookup_join(
        passages.where("level > 0"), originals, ["chat", "digest"], "inner"
    )
    return quoted.where("original < place")


def _resolve_quote_links(matches: DataFrame) -> DataFrame:
    chains = (
        matches.groupBy("chat", "place", "level", "original")
        .agg(F.sum("chars").alias("chars"))
        .groupBy("chat", "place", "level")
        .agg(max_by("original", struct("chars", "original")).alias("original"))
        .groupBy("chat", "place")
        .agg(sort_array(collect_list(struct("level", "original"))).alias("chain"))
    )
    return (
        chains.selectExpr("*", "posexplode(chain) AS (step, quoted)")
        .withColumn("outer", expr("get(chain, step - 1)"))
        .where(
            "step = 0 OR (quoted.level = outer.level + 1 AND quoted.original < outer.original)"
        )
        .selectExpr(
            "chat",
            "coalesce(outer.original, place) AS place",
            "quoted.original AS parent",
            "least(step, 1) AS link",
        )
    )


def _compute_dfs_order(tree: DataFrame) -> DataFrame:
    """Compute each message's ``position`` and ``depth`` from its rank in the tree's Euler tour."""

    def make_tour_node(key_col: str, leaving: bool) -> Column:
        node = struct(
            "chat", col(key_col).alias("place"), lit(leaving).alias("leaving")
        )
        return when(isnotnull(key_col), node)

    def make_edge(node: Column, predecessor: Column) -> Column:
        return struct(node.alias("node"), predecessor.alias("before"))

    siblings = Timeline(["chat", "parent"], ["place"], tree).scan(
        tree, older=previous_non_null("place"), younger=next_row("place")
    )
    enter_node = make_tour_node("place", False)
    exit_node = make_tour_node("place", True)
    edges = array(
        make_edge(
            enter_node,
            coalesce(make_tour_node("older", True), make_tour_node("parent", False)),
        ),
        make_edge(exit_node, enter_node),
        make_edge(when(isnull("younger"), make_tour_node("parent", True)), exit_node),
    )
    # Replies sort after their parent, so max() links the parent's exit to its last reply's exit.
    reverse_edges = checkpoint(
        siblings.select(inline(edges))
        .where(isnotnull("node"))
        .groupBy("node")
        .agg(F.max("before").alias("successor"))
    )
    tour = find_chain_ends(reverse_edges)
    enter_events = tour.where("NOT node.leaving").select(
        "node.chat", "node.place", "hops"
    )
    ranked = Timeline(["chat"], ["hops"], enter_events).scan(
        enter_events, number=row_number()
    )
    return ranked.selectExpr(
        "chat", "place", "number - 1 AS position", "2 * (number - 1) - hops AS depth"
    )


def _resolve_parents(
    messages: Sequence[QuotedLines],
) -> tuple[list[tuple[int, int]], list[set[int]]]:
    """Return each message's (parent, link) and linked quote blocks for one conversation.

    The root message has parent -1.
    """
    originals: dict[int, int] = {}
    candidates = [[(idx - 1, _BY_ORDER)] for idx in range(len(messages))]
    linked_blocks = [set() for _ in messages]
    for idx, lines in enumerate(messages):
        chars_by_level: dict[int, Counter] = defaultdict(Counter)
        for block, level, digest, chars in _hash_passages(lines):
            if not level:
                originals.setdefault(digest, idx)
            elif originals.get(digest, idx) < idx:
                chars_by_level[level][originals[digest]] += chars
                linked_blocks[idx].add(block)
        chain = sorted(
            (level, max(counts.items(), key=itemgetter(1, 0))[0])
            for level, counts in chars_by_level.items()
        )
        if chain:
            candidates[idx].append((chain[0][1], _BY_QUOTE))
        for (outer_level, outer), (inner_level, inner) in pairwise(chain):
            if inner_level == outer_level + 1 and inner < outer:
                candidates[outer].append((inner, _BY_NESTED_QUOTE))
    parents = [
        max(options, key=lambda option: (-option[1], option[0]))
        for options in candidates
    ]
    return parents, linked_blocks


def _traverse_thread(
    texts: Sequence[str | None],
) -> Iterator[tuple[int, int, int, int, str]]:
    """Yield one conversation's messages depth-first, with the fields of ``_REPLIES_TYPE``."""
    messages = list(map(_parse_lines, texts))
    (parents, linked_blocks), replies = _resolve_parents(messages), defaultdict(list)
    for idx, (parent, _) in enumerate(parents):
        replies[parent].append(idx)
    stack = [(0, 0)]
    while stack:
        idx, depth = stack.pop()
        yield idx, *parents[idx], depth, _strip_quotes(
            messages[idx], linked_blocks[idx]
        )
        stack.extend((reply, depth + 1) for reply in reversed(replies[idx]))


def _hash_passages(lines: QuotedLines) -> set[tuple[int, int, int, int]]:
    """Hash each line (to match trimmed quotes) and each sentence (to match rewrapped quotes)."""
    passages = set()
    for block_idx, (level, block) in enumerate(groupby(lines, itemgetter(0))):
        text = "\n".join(line.content for line in block).casefold()
        encoded = (
            text if text.isascii() else _NON_ASCII_PUNCTUATION_PATTERN.sub(" ", text)
        ).encode()
        for passage in (*encoded.split(b"\n"), *_SENTENCE_END_PATTERN.split(encoded)):
            if normalized := b" ".join(
                passage.translate(_PUNCTUATION_TO_SPACE).split()
            ):
                passages.add(
                    (
                        block_idx,
                        level,
                        xxhash.xxh3_64_intdigest(normalized) >> 1,
                        len(normalized),
                    )
                )
    return passages


def _strip_quotes(lines: QuotedLines, linked: set[int]) -> str:
    """Remove a message's ``linked`` quote blocks and, if it has any, its blank quote blocks."""
    output_lines = []
    for block_idx, (level, group) in enumerate(groupby(lines, itemgetter(0))):
        block = list(group)
        is_spacer = level and linked and not any(line.content.strip() for line in block)
        if block_idx not in linked and not is_spacer:
            output_lines += [line.as_written for line in block]
    return "\n".join(output_lines).strip("\r\n")


def _thread_batch(conversations: pa.Array) -> pa.Array:
    return pa.array(
        (list(_traverse_thread(texts.as_py())) for texts in conversations),
        _REPLIES_TYPE,
    )


def _hash_passages_batch(texts: pa.Array) -> pa.Array:
    return pa.array(
        (sorted(_hash_passages(_parse_lines(t.as_py()))) for t in texts), _PASSAGES_TYPE
    )


def _strip_quotes_batch(texts: pa.Array, linked: pa.Array) -> pa.Array:
    pairs = zip(texts.to_pylist(), linked.to_pylist())
    return pa.array(
        (
            _strip_quotes(_parse_lines(text), set(blocks or ()))
            for text, blocks in pairs
        ),
        texts.type,
    )
