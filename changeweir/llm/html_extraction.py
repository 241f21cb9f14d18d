"""Extract the main text of web pages by inferring each host's template from its pages.

The method follows ExAlg (Arasu and Garcia-Molina, 2003). Tokens that a template emits together
occur equally often on every page, so they share an occurrence vector. Such an equivalence class is
valid if its tokens are consistently ordered and it nests with the other classes. The nested valid
classes form the template. The remaining page content fills the template's slots, and the main text
is the container whose slots hold the most text, excluding elements marked up as menus, adverts or
comments.

Occurrence vectors are only compared for equality, so each is represented by an aggregate hash.
Every step is therefore an aggregation with map-side combining or a lookup join, and no task has to
hold all of a host's pages in memory.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_xor,
    bool_or,
    col,
    collect_list,
    count,
    inline,
    isnull,
    length,
    mode,
    size,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from changeweir.llm.batches import with_arrow_columns
from changeweir.llm.columns import quoted_col, sanitised_text_col
from changeweir.llm.html_templates import Template
from changeweir.llm.html_tokens import read_page
from changeweir.llm.url_filters import extract_host
from changeweir.operators.lookup import reference_lookup
from changeweir.sources.scratch import stash

# For a text token, ``holder`` is the enclosing element's token and ``size`` is its non-link length.
# For a start tag, ``size`` is the total for the text directly inside the element.
_TOKEN_USAGE_SCHEMA = (
    "uses array<struct<token bigint, count int, place int, size bigint, holder bigint>>"
)
# A slot is boilerplate if more than this fraction of its text recurs across many pages.
_BOILERPLATE_RATIO = 0.8


def _compute_token_usage(htmls: pa.Array) -> list:
    """Return each page's dictionary-encoded token sequence and per-token usage statistics."""
    sequences, usages = [], []
    for page in map(read_page, htmls.to_pylist()):
        sizes, parents = Counter(), {}
        for block in page.blocks:
            parents[page.tokens[block.place]] = block.holder.token
            for token in (page.tokens[block.place], block.holder.token):
                sizes[token] += max(len(block.text) - block.linked, 0)
        counts = Counter(page.tokens)
        indices = {token: i for i, token in enumerate(counts)}
        sequences.append([indices[token] for token in page.tokens])
        usages.append(
            [(t, counts[t], i, sizes[t], parents.get(t)) for t, i in indices.items()]
        )
    return [sequences, usages]


def _build_templates(hosts: pa.Array, classes: pa.ListArray) -> Iterator[Template]:
    """Yield the template for each row, cached per host within the batch."""
    cache: dict[str, Template] = {}
    for row_idx, host in enumerate(hosts.to_pylist()):
        if host not in cache:
            cache[host] = Template(classes[row_idx].as_py())
        yield cache[host]


def _check_token_classes(
    sequences: pa.ListArray,
    tokens: pa.ListArray,
    hosts: pa.Array,
    classes: pa.ListArray,
) -> list:
    pages = zip(
        _build_templates(hosts, classes), sequences.to_pylist(), tokens.to_pylist()
    )
    matches = (
        template.fit([vocab[i] for i in sequence])
        for template, sequence, vocab in pages
    )
    return [
        [
            [(cid, parent, cid in m.broken) for cid, parent in m.parents.items()]
            for m in matches
        ]
    ]


def _extract_main_texts(htmls: pa.Array, hosts: pa.Array, classes: pa.Array) -> list:
    pages = map(read_page, htmls.to_pylist())
    return [list(map(Template.main_text, _build_templates(hosts, classes), pages))]


def _group_classes_by_host(classes: DataFrame) -> DataFrame:
    """Collect the ``classes`` of each ``host``, sorted by descending support and then size."""
    sort_key = struct(
        (-col("support")).alias("pages"), (-size("members")).alias("tokens")
    )
    fields = [name for name in classes.columns if name not in ("host", "support")]
    sorted_classes = sort_array(collect_list(struct(sort_key.alias("order"), *fields)))
    return stash(
        classes.groupBy("host").agg(sorted_classes.alias("classes")), "templates"
    )


@dataclass(frozen=True)
class HtmlExtractor:
    """Infers per-host templates and uses them to extract the main text of pages.

    A token class needs at least two tokens, including a tag. It must appear on at least
    ``min_pages`` distinct pages and a ``min_share`` fraction of the host's pages. Text tokens must
    appear on more than half, so that a widely duplicated article is not mistaken for template.
    This also bounds the template size by the mean page size divided by ``min_share``.
    A class remains valid if it is out of order or incorrectly nested on at most
    ``max_broken_share`` of its pages. For hosts without a template, extraction falls back to each
    page's own text lengths.
    """

    min_pages: int = 4
    min_share: float = 0.1
    max_broken_share: float = 0.1
    url_col: str = "url"
    html_col: str = "html"

    def templates(self, pages: DataFrame) -> DataFrame:
        """Return each ``host`` that has a template, with its valid ``classes`` and their parents.

        Pages are deduplicated, and pages without a host are ignored.
        """
        html_df = pages.select(
            self._host(), sanitised_text_col(self.html_col).alias("html")
        )
        with_host_df = html_df.filter(col("host") != "")
        tokenised_df = with_arrow_columns(
            with_host_df,
            [col("html")],
            _compute_token_usage,
            f"sequence array<int>, {_TOKEN_USAGE_SCHEMA}",
        )
        deduped_df = stash(tokenised_df.drop("html").distinct(), "page-tokens")
        candidates_df = stash(self._equivalence_classes(deduped_df), "token-classes")

        input_cols = [
            col(name) for name in ("sequence", "uses.token", "host", "classes")
        ]
        schema = "checks array<struct<id bigint, parent bigint, broken boolean>>"
        joined_df = reference_lookup(
            deduped_df, _group_classes_by_host(candidates_df), ["host"]
        )
        valid_df = (
            with_arrow_columns(
                joined_df, input_cols, _check_token_classes, schema, slab_size=1 << 18
            )
            .select("host", inline("checks"))
            .groupBy("host", "id")
            .agg(
                mode("parent", deterministic=True).alias("parent"),
                avg(col("broken").cast("int")).alias("broken_share"),
            )
            .filter(col("broken_share") <= self.max_broken_share)
        )
        return _group_classes_by_host(
            candidates_df.join(valid_df.drop("broken_share"), ["host", "id"])
        )

    def extract(
        self,
        pages: DataFrame,
        id_col: str = "page_id",
        templates: DataFrame | None = None,
    ) -> DataFrame:
        """Return the id, URL, main ``text`` and ``n_chars`` of each page.

        If ``templates`` is not given, they are inferred from ``pages``. HTML entities are decoded,
        whitespace and single ``<br>`` tags within a block collapse to one space, and blocks are
        joined by blank lines in document order. A null or empty page, or one without main text,
        yields an empty string. Ties between equally large containers go to the first. A null URL
        has no host and therefore no template. Duplicate rows are preserved, other columns are
        ignored, and empty input produces empty output.
        """
        html_df = pages.select(
            quoted_col(id_col).alias("id"),
            quoted_col(self.url_col).alias("url"),
            self._host(),
            sanitised_text_col(self.html_col).alias("html"),
        )
        templates = self.templates(pages) if templates is None else templates
        joined_df = reference_lookup(html_df, templates, ["host"], "left")
        input_cols = [col(name) for name in ("html", "host", "classes")]
        return with_arrow_columns(
            joined_df, input_cols, _extract_main_texts, "text string"
        ).select(
            col("id").alias(id_col),
            col("url").alias(self.url_col),
            "text",
            length("text").cast("bigint").alias("n_chars"),
        )

    def _host(self) -> Column:
        return extract_host(sanitised_text_col(self.url_col)).alias("host")

    def _frequent_tokens(self, pages: DataFrame) -> DataFrame:
        """Return each host's tokens on at least ``min_pages`` pages.

        ``id`` is a hash of the token's occurrence vector.
        """
        page_hash = xxhash64("sequence", "uses.token")
        frequent_df = stash(
            pages.select("host", page_hash.alias("page"), "uses")
            .select("host", "page", inline("uses"))
            .groupBy("host", "token", "holder")
            .agg(
                bit_xor(xxhash64("page", "count")).alias("id"),
                count("*").alias("support"),
                (F.min("count") == F.max("count")).alias("fixed"),
                F.sum("place").alias("place"),
                F.sum("size").alias("size"),
            )
            .filter(col("support") >= self.min_pages),
            "frequent-tokens",
        )
        by_slot = frequent_df.groupBy("host", col("holder").alias("token"))
        shared_sizes_df = by_slot.agg(F.sum("size").alias("shared"))
        return frequent_df.join(shared_sizes_df, ["host", "token"], "left").withColumns(
            {
                "slot_size": col("size") / col("support"),
                "stock": zeroifnull("shared") > _BOILERPLATE_RATIO * col("size"),
            }
        )

    def _equivalence_classes(self, pages: DataFrame) -> DataFrame:
        """Return ``host``, ``id``, ``support``, ``fixed`` and ordered ``members`` per class."""
        page_counts_df = stash(
            pages.groupBy("host").agg(count("*").alias("pages")), "host-sizes"
        )
        support_ratio = col("support") / col("pages")
        is_tag = isnull("holder")
        members = sort_array(
            collect_list(struct("place", "token", "slot_size", "stock"))
        )
        return (
            reference_lookup(self._frequent_tokens(pages), page_counts_df, ["host"])
            .filter(
                (support_ratio >= self.min_share) & (is_tag | (support_ratio > 0.5))
            )
            .groupBy("host", "id", "support", "fixed")
            .agg(members.alias("members"), bool_or(is_tag).alias("has_tag"))
            .filter((size("members") > 1) & col("has_tag"))
            .drop("has_tag")
        )
