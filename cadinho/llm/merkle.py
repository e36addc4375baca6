"""Fingerprint documents with Merkle trees over paragraphs and sections, implemented as column expressions.

Paragraphs are delimited by line feeds. A section ends at an empty paragraph or at one whose digest is in the lowest
eighth of the hash range. This is content-defined chunking, so an insertion leaves subsequent sections unchanged.
Every step is a linear pass or a sort over a text's paragraphs, so very long texts need no special handling.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from cadinho.llm.frames import evaluate_once, text_or_empty

_SECTION_BOUNDARY_THRESHOLD = "2"


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Add each document's Merkle `tree` and its root digest as `fingerprint`. Null text is treated as empty."""
    return documents.withColumn("tree", merkle_tree(text_or_empty())).withColumn(
        "fingerprint", col("tree.root")
    )


def merkle_tree(text: Column) -> Column:
    """Build the Merkle tree of `text` as a struct of `root`, `length` and `sections`.

    Roots are equal if and only if the texts are equal. Null text is treated as empty.
    Each section has a `digest` and `paragraphs`; each paragraph has a `digest`, a zero-based `number` and a `length`.
    Lengths are in code points and include one line feed per paragraph. Digests are SHA-256, domain-separated by level.
    """
    text = coalesce(text, lit(""))

    def build_leaf(paragraph: Column, index: Column) -> Column:
        digest = sha2(concat(lit("paragraph:"), paragraph), 256)
        return struct(
            digest.alias("digest"),
            index.alias("number"),
            (length(paragraph) + 1).alias("length"),
        )

    def build_section(paragraphs: Column) -> Column:
        return struct(
            _parent_digest("section:", paragraphs).alias("digest"),
            paragraphs.alias("paragraphs"),
        )

    def build_tree(sections: Column) -> Column:
        root = _parent_digest("document:", sections)
        return struct(
            root.alias("root"),
            (length(text) + 1).alias("length"),
            sections.alias("sections"),
        )

    leaves = transform(split(text, "\n"), build_leaf)
    leaves_by_section = _split_at_boundaries(
        leaves,
        lambda leaf, _: (leaf["length"] == 1)
        | (leaf["digest"] < _SECTION_BOUNDARY_THRESHOLD),
    )
    return evaluate_once(transform(leaves_by_section, build_section), build_tree)


def compare_trees(old: Column, new: Column) -> Column:
    """Diff two trees into a struct of `equal`, `removed`, `added` and `likeness`, visiting only branches that differ.

    `removed` and `added` list the numbers of the paragraphs in `old` and `new`, respectively, that are missing from the
    other tree's changed sections. `likeness` is the fraction of the combined text length outside those paragraphs. It
    can therefore be 1 when paragraphs were only moved or duplicated; use `equal` to distinguish that case.
    """

    def diff_nodes(pair: Column) -> Column:
        return array(
            _unmatched_nodes(pair[0], pair[1]), _unmatched_nodes(pair[1], pair[0])
        )

    def build_summary(edits: Column) -> Column:
        edited_length = aggregate(
            flatten(edits), lit(0).cast("long"), lambda acc, leaf: acc + leaf["length"]
        )
        return struct(
            (old["root"] == new["root"]).alias("equal"),
            sort_array(edits[0]["number"]).alias("removed"),
            sort_array(edits[1]["number"]).alias("added"),
            (1 - edited_length / (old["length"].cast("long") + new["length"])).alias(
                "likeness"
            ),
        )

    section_diff = evaluate_once(array(old["sections"], new["sections"]), diff_nodes)
    paragraph_diff = evaluate_once(
        transform(section_diff, lambda side: flatten(side["paragraphs"])), diff_nodes
    )
    return evaluate_once(paragraph_diff, build_summary)


def _parent_digest(level_prefix: str, children: Column) -> Column:
    return sha2(concat_ws("", lit(level_prefix), children["digest"]), 256)


def _unmatched_nodes(nodes: Column, other_nodes: Column) -> Column:
    """Return the `nodes` whose digest is not in `other_nodes`. Sorting both together avoids an all-pairs comparison."""
    left = transform(
        nodes,
        lambda node, index: struct(
            node["digest"].alias("digest"), index.alias("index")
        ),
    )
    right = transform(
        other_nodes,
        lambda node: struct(node["digest"].alias("digest"), lit(-1).alias("index")),
    )
    digest_groups = _split_at_boundaries(
        sort_array(concat(left, right)), lambda a, b: a["digest"] != b["digest"]
    )
    left_only = flatten(F.filter(digest_groups, lambda group: group[0]["index"] >= 0))
    return transform(left_only, lambda entry: nodes[entry["index"]])


def _split_at_boundaries(
    values: Column, is_boundary: Callable[[Column, Column], Column]
) -> Column:
    """Split an array into non-empty chunks wherever `is_boundary` is true for two adjacent elements."""

    def split_items(items: Column) -> Column:
        def get_end_offset(item: Column, index: Column) -> Column:
            return when(
                (index == size(items) - 1) | is_boundary(item, get(items, index + 1)),
                index + 1,
            )

        def slice_chunk(ends: Column, index: Column) -> Column:
            start = coalesce(get(ends, index - 1), lit(0))
            return F.slice(items, start + 1, ends[index] - start)

        end_offsets = F.filter(
            transform(items, get_end_offset), lambda offset: offset.isNotNull()
        )
        return evaluate_once(
            end_offsets,
            lambda ends: transform(ends, lambda _, index: slice_chunk(ends, index)),
        )

    return evaluate_once(values, split_items)
