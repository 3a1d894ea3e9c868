"""Main text extraction by detecting the template shared across a host's pages.

The token streams of a host's pages are concatenated, and a suffix array finds the long substrings
that occur on multiple pages. Blocks covered by substrings found on most pages form the host's
template and are removed. The article is the section with the most unique text. Repetition alone
cannot distinguish a one-off advert or comment from prose, or a reprinted article from a menu, so
markup is also used as a signal.

Each layout within a host has its own template: the content that most pages with that layout share
within it. Large hosts are processed in shards, whose counts are aggregated before use.
"""

import json
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from enum import IntEnum
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.llm.batches import (
    Words,
    window_coverage_mask,
    hash_bytes,
    map_groups,
    sizes_to_offsets,
    apply_text_udf,
    hash_space_delimited,
    hash_windows,
)
from lotline.llm.html_blocks import Block, parse_blocks
from lotline.llm.run_counts import (
    SHARD_KEYS,
    WHOLE_PAGE_LAYOUT,
    ShardNgrams,
    compute_host_totals,
)
from lotline.llm.suffix_array import count_pages_sharing_ngram
from lotline.operators.lookups import lookup_join

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"

_CODEC = pa.Codec("zstd")


class RepetitionLevel(IntEnum):
    """How widely a block is repeated across a host's pages."""

    UNIQUE = 0
    REPEATED = 1
    TEMPLATE = 2


# Per-character weights for scoring candidate article sections, and markup-based multipliers.
_REPETITION_WEIGHTS = {
    RepetitionLevel.UNIQUE: 1.0,
    RepetitionLevel.REPEATED: 0.25,
    RepetitionLevel.TEMPLATE: 0.01,
}
_ARTICLE_FACTOR = 4
_HEADLINE_FACTOR = 8

# The first block at least this long after a headline is treated as the opening paragraph.
_OPENING_CHARS = 80

# Duplicate groups larger than this fraction of a shard get dedicated shards. They are detected by
# sampling about `_PROBES` pages per shard.
_BULKY_LOAD = 0.25
_PROBES = 16


@dataclass(frozen=True)
class ExtractionSettings:
    """Repetition thresholds, and shard limits that bound the size of each suffix array.

    Attributes:
        min_tokens: Minimum length of a shared substring, in tokens.
        min_cover: Minimum fraction of a block's words that shared substrings must cover.
        template_share: A substring is part of the template if it occurs on at least this fraction
            of a host's pages, or of the pages with the layout it appears in.
        template_pages: Minimum number of pages a template substring must occur on.
        article_template_pages: The same minimum for text inside article markup, which needs
            stronger evidence.
        shard_pages: Hosts with more pages than this are sharded. Sharding does not affect results.
        shard_bytes: Hosts with more bytes of HTML than this are also sharded.
    """

    min_tokens: int = 6
    min_cover: float = 0.8
    template_share: float = 0.6
    template_pages: int = 3
    article_template_pages: int = 5
    shard_pages: int = 256
    shard_bytes: int = 16 << 20


def extract_main_text(
    pages: DataFrame, settings: ExtractionSettings = ExtractionSettings()
) -> DataFrame:
    """Extract the main text from each row of `pages` (`page_id`, `url`, `html`).

    Returns `page_id`, `url` and `text`: the article's blocks in page order, joined by newlines.
    `n_blocks` counts all visible blocks and `n_repeated_blocks` those shared with other pages.
    Pages are parsed map-side, so only their compressed visible text is shuffled.

    Null `html` yields empty text. Pages whose `url` is null or has no host are grouped as one host.
    Pages with the same text outside boilerplate markup count as one, so duplicates do not cause
    each other's content to be removed. Null and duplicate ids pass through. Other columns are
    ignored.
    """
    shards = _shard_pages(pages, settings)
    totals = compute_host_totals(shards, partial(_extract_shard_ngrams, settings))
    texts = map_groups(
        [shards, totals],
        SHARD_KEYS,
        partial(_extract_shard_text, settings),
        "page_id long, url string, text string, n_blocks long, n_repeated_blocks long, count long",
    )
    return texts.withColumn("count", F.explode(F.sequence(F.lit(1), "count"))).drop(
        "count"
    )


def _shard_pages(pages: DataFrame, settings: ExtractionSettings) -> DataFrame:
    """Parse and shard pages for `compute_host_totals`, collapsing identical rows with a `count`."""
    host = F.coalesce(F.regexp_extract(F.lower("url"), _HOST_PATTERN, 1), F.lit(""))
    pages = pages.select(
        F.col("page_id").cast("long"), "url", "html", host.alias("host")
    )
    size = F.coalesce(F.octet_length("html"), F.lit(0))
    host_load = F.greatest(
        F.count("*") / settings.shard_pages, F.sum(size) / settings.shard_bytes
    )
    host_stats = pages.groupBy("host").agg(
        F.ceil(host_load).alias("shards"),
        F.sum(size).alias("host_bytes"),
        (F.floor(F.sum(size) / settings.shard_bytes) + 1).alias("buckets"),
    )
    pages = lookup_join(pages, host_stats.filter(F.col("shards") > 1), ["host"], "left")
    parsed_page = apply_text_udf(
        "html", _parse_pages, "content long, blocks binary"
    ).alias("page")

    # Sampling only mitigates skew: duplicates are counted the same whether or not it detects them.
    page_load = F.greatest(F.lit(1 / settings.shard_pages), size / settings.shard_bytes)
    hot_keys = (
        pages.filter(F.col("shards").isNotNull() & (F.rand(0) < _PROBES * page_load))
        .select(
            "host", parsed_page, F.greatest(page_load, F.lit(1 / _PROBES)).alias("load")
        )
        .groupBy("host", "page.content")
        .agg(F.sum("load").alias("load"), F.count("*").alias("hits"))
        .filter((F.col("load") > _BULKY_LOAD) & (F.col("hits") > 1))
        .select("host", "content", F.ceil("load").alias("parts"))
    )
    cols = ["page_id", "url", "host_bytes", "buckets"]
    parsed = pages.select("host", "shards", *cols, parsed_page).select(
        "host", "shards", *cols, "page.*"
    )
    content, parts = F.col("content"), F.col("parts")
    shard = F.when(parts.isNull(), content % F.coalesce("shards", F.lit(1))).otherwise(
        -1 - content
    )
    salt = F.pmod(F.xxhash64("page_id", "url", "blocks"), F.coalesce(parts, F.lit(1)))
    sharded = lookup_join(parsed, hot_keys, ["host", "content"], "left").select(
        "host", shard.alias("shard"), salt.alias("part"), *cols, "blocks"
    )
    return sharded.repartition(*SHARD_KEYS).groupBy(*sharded.columns).count()


def _parse_pages(htmls: pa.Array) -> tuple[np.ndarray, list[bytes]]:
    """Return a non-negative content hash and the compressed blocks for each page."""
    contents, payloads = [], []
    for blocks in map(parse_blocks, htmls.to_pylist()):
        contents.append(_join_content_text(blocks).encode())
        encoded = json.dumps(
            list(zip(*blocks)), ensure_ascii=False, separators=(",", ":")
        ).encode()
        payloads.append(
            len(encoded).to_bytes(4) + _CODEC.compress(encoded, asbytes=True)
        )
    return (hash_bytes(contents) >> np.uint64(1)).astype(np.int64), payloads


def _join_content_text(blocks: list[Block]) -> str:
    return "\n".join(block.text for block in blocks if not block.is_furniture)


def _deserialise_blocks(row: dict) -> list[Block]:
    payload = row["blocks"]
    encoded = _CODEC.decompress(payload[4:], int.from_bytes(payload[:4]), asbytes=True)
    return list(map(Block._make, zip(*json.loads(encoded))))


def _extract_shard_ngrams(
    settings: ExtractionSettings, rows: list[dict]
) -> ShardNgrams:
    return _TokenStream(
        list(map(_deserialise_blocks, rows)), settings.min_tokens
    ).runs()


def _extract_shard_text(
    settings: ExtractionSettings, rows: list[dict], totals: list[dict]
) -> Iterator[tuple]:
    pages = list(map(_deserialise_blocks, rows))
    for row, blocks, levels in zip(
        rows, pages, classify_block_repetition(pages, settings, totals)
    ):
        text = _extract_article_text(blocks, levels)
        n_repeated = sum(level != RepetitionLevel.UNIQUE for level in levels)
        yield row["page_id"], row["url"], text, len(blocks), n_repeated, row["count"]


def classify_block_repetition(
    pages: Sequence[list[Block]],
    settings: ExtractionSettings,
    totals: Sequence[dict] = (),
) -> list[list[int]]:
    """Return each block's `RepetitionLevel` by page, for a host or a shard with its `totals`."""
    if not any(pages):
        return [[] for _ in pages]
    stream = _TokenStream(pages, settings.min_tokens)
    tokens = stream.tokens()
    block_ids = stream.owners
    starts = stream.starts
    page_counts = count_pages_sharing_ngram(
        tokens, stream.block_contents[block_ids], settings.min_tokens
    )[starts]
    host_counts, layout_counts = stream.runs().pages(totals)
    page_counts = np.maximum(page_counts, host_counts[: len(starts)])
    n_host_pages = max(stream.contents.max() + 1, host_counts[-1])
    shared_ngrams = np.flatnonzero(page_counts > 1)
    n_layout_pages = layout_counts[len(starts) + block_ids[starts[shared_ngrams]]]
    in_article = np.array([block.in_article for block in stream.blocks])

    def flag_covered(ngram_indices: np.ndarray) -> np.ndarray:
        token_mask = window_coverage_mask(
            starts[ngram_indices], settings.min_tokens, len(tokens)
        )
        n_covered = np.bincount(
            block_ids[stream.is_word & token_mask], minlength=len(stream.blocks)
        )
        return n_covered >= settings.min_cover * stream.word_counts - 1e-9

    def flag_template(counts: np.ndarray, total_pages: int | np.ndarray) -> np.ndarray:
        is_common = counts >= np.maximum(settings.template_share * total_pages, 2)
        return np.where(
            in_article,
            flag_covered(
                shared_ngrams[is_common & (counts >= settings.article_template_pages)]
            ),
            flag_covered(
                shared_ngrams[is_common & (counts >= settings.template_pages)]
            ),
        )

    is_template = flag_template(page_counts[shared_ngrams], n_host_pages)
    host_levels = np.select(
        [is_template, flag_covered(shared_ngrams)],
        [RepetitionLevel.TEMPLATE, RepetitionLevel.REPEATED],
    )
    layout_levels = np.where(
        flag_template(layout_counts[shared_ngrams], n_layout_pages),
        RepetitionLevel.TEMPLATE,
        host_levels,
    )
    page_levels = np.split(
        np.array([host_levels, layout_levels]), stream.page_starts[1:], axis=1
    )
    return [
        _preserve_reprints(page, *levels.tolist())
        for page, levels in zip(pages, page_levels)
    ]


def _preserve_reprints(
    blocks: list[Block], host_levels: list[int], layout_levels: list[int]
) -> list[int]:
    """Return `layout_levels`, falling back to `host_levels` if the article would be removed.

    A rare layout may contain only reprints of one article, making it look like template text.
    """
    prose = [
        (block, layout_levels[i] != RepetitionLevel.TEMPLATE)
        for i, block in enumerate(blocks)
        if not (
            block.is_furniture
            or block.is_links
            or host_levels[i] == RepetitionLevel.TEMPLATE
        )
    ]
    headline_mask = [keep for block, keep in prose if block.is_headline]
    body_chars = sum(
        len(block.text) for block, keep in prose if keep and not block.is_headline
    )
    return (
        layout_levels
        if body_chars >= _OPENING_CHARS and (any(headline_mask) or not headline_mask)
        else host_levels
    )


class _TokenStream:
    """All pages concatenated into a single token sequence.

    Each block is a markup token followed by its words. The first block of each page gets a unique
    sentinel instead of its markup token, so no shared substring crosses a page boundary.

    Attributes:
        page_starts: Index of each page's first block.
        contents: Content id of each page, shared only by duplicates; `block_contents` holds the
            same id per block.
        owners: Block index of each token.
        starts: Start offsets of the n-grams of `length` tokens that lie within a single page.
    """

    def __init__(self, pages: Sequence[list[Block]], length: int):
        self.length = length
        self.blocks = blocks = [block for page in pages for block in page]
        block_counts = [len(page) for page in pages]
        content_ids = {}
        self.page_starts = sizes_to_offsets(block_counts)[:-1]
        self.contents = np.array(
            [
                content_ids.setdefault(_join_content_text(p), len(content_ids))
                for p in pages
            ]
        )
        self.block_contents = np.repeat(self.contents, block_counts)

        self.word_counts = np.array(
            [block.text.count(" ") + 1 for block in blocks], np.int64
        )
        self.owners = np.repeat(np.arange(len(blocks)), self.word_counts + 1)
        block_starts = sizes_to_offsets(self.word_counts + 1)[:-1]
        self.is_word = ~window_coverage_mask(block_starts, 1, len(self.owners))
        self._borders = block_starts[self.page_starts[self.page_starts < len(blocks)]]
        boundary_cumsum = sizes_to_offsets(
            window_coverage_mask(self._borders, 1, len(self.owners))
        )
        self.starts = np.flatnonzero(
            boundary_cumsum[length:] == boundary_cumsum[:-length]
        )

    def tokens(self) -> np.ndarray:
        """Return an integer id for each token; equal tokens share an id."""
        words = Words.of(
            pa.array([block.text for block in self.blocks], pa.large_string())
        )
        tokens = np.empty(len(self.owners), np.int64)
        tokens[self.is_word] = words.ids
        tokens[~self.is_word] = [-1 - block.path for block in self.blocks]
        tokens[self._borders] = len(words.vocabulary) + self._borders
        return tokens

    def runs(self) -> ShardNgrams:
        """Return the n-grams at `starts`, then an empty one per block and page to count pages."""
        # Words never contain tabs, so they cannot collide with the tab-prefixed markup tokens.
        text = "".join(f"\t{block.path} {block.text} " for block in self.blocks)
        ngram_hashes = hash_windows(hash_space_delimited(text.encode()), self.length)
        empty_hashes = np.zeros(len(self.blocks) + len(self.contents), np.uint64)
        block_ids = np.append(self.owners[self.starts], np.arange(len(self.blocks)))
        layouts = np.array([block.layout for block in self.blocks], np.int64)
        return ShardNgrams(
            *np.unique(
                np.append(ngram_hashes[self.starts], empty_hashes), return_inverse=True
            ),
            np.append(self.block_contents[block_ids], self.contents),
            np.append(
                layouts[block_ids], np.full(len(self.contents), WHOLE_PAGE_LAYOUT)
            ),
        )


def _extract_article_text(blocks: list[Block], levels: list[int]) -> str:
    """Return the top-scoring section's text, excluding template, boilerplate and menu blocks."""
    prose_indices = [
        i
        for i, block in enumerate(blocks)
        if not (block.is_furniture or block.is_links)
    ]
    if not prose_indices:
        return ""
    in_article, path, start, end = _select_best_section(blocks, levels, prose_indices)
    if in_article:
        # Link blocks unique to this page are part of the article.
        selected = [
            i
            for i in range(start, end)
            if not (blocks[i].is_furniture or (blocks[i].is_links and levels[i]))
        ]
    else:
        selected = [
            i
            for i in prose_indices
            if start <= i < end or blocks[i].section_path == path
        ]

    headline_indices = [i for i in selected if blocks[i].is_headline]
    if not headline_indices:
        preceding = [
            i
            for i in prose_indices
            if i < selected[0] and levels[i] != RepetitionLevel.TEMPLATE
        ]
        selected[:0] = _find_lead_in(blocks, preceding, end, in_article)
    # If even the headline is on most pages, this is a reprinted article rather than template text.
    is_reprint = in_article and any(
        levels[i] == RepetitionLevel.TEMPLATE for i in headline_indices
    )
    output_indices = (
        i for i in selected if is_reprint or levels[i] != RepetitionLevel.TEMPLATE
    )
    return "\n".join(blocks[i].text for i in output_indices)


def _select_best_section(
    blocks: list[Block], levels: list[int], prose_indices: list[int]
) -> tuple:
    scores = Counter()
    headline_sections = set()
    awaiting_opening = False
    for i in prose_indices:
        block, section = blocks[i], _section_key(blocks[i])
        scores[section] += _REPETITION_WEIGHTS[levels[i]] * len(block.text)
        is_opening = awaiting_opening and len(block.text) >= _OPENING_CHARS
        if (block.is_headline or is_opening) and levels[i] != RepetitionLevel.TEMPLATE:
            headline_sections.add(section)
            awaiting_opening = block.is_headline and not block.in_article

    def score_section(section: tuple) -> float:
        factor = _ARTICLE_FACTOR if section[0] else 1
        return (
            scores[section]
            * factor
            * (_HEADLINE_FACTOR if section in headline_sections else 1)
        )

    return max(scores, key=score_section)


def _find_lead_in(
    blocks: list[Block], preceding: list[int], end: int, in_article: bool
) -> list[int]:
    """Find the last headline before a section, plus the blocks between if both share a container."""
    for position, i in reversed(list(enumerate(preceding))):
        if blocks[i].is_headline:
            return (
                [i]
                if in_article or blocks[i].section_end < end
                else preceding[position:]
            )
    return []


def _section_key(block: Block) -> tuple[bool, int, int, int]:
    return block.in_article, block.section_path, block.section_start, block.section_end
