"""Document fingerprints: a Merkle tree over sections, paragraphs and their passages.

A text is cut into sections at blank lines, sections into paragraphs at line
ends. Each paragraph has a hash, each section the hash of its paragraphs'
hashes, and the root the hash of the sections' hashes: equal roots mean equal
texts, and where roots differ, the branches that differ hold the edits. Long
paragraphs are also hashed by passages (sentences, cut after 40 characters), so
that the likeness of two texts counts the unchanged part of an edited paragraph.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SECTION_BREAK = r"\n(?=[ \t]*\n)"
PASSAGE = r"[^.!?\n]{1,40}[.!?\n]*|[.!?\n]+"


def _digest(value: Column) -> Column:
    return F.sha2(value, 256)


def sections(text: Column) -> Column:
    """The tree below the root: an array of sections, each with ``hash`` and its ``paragraphs``' hashes in order."""
    hashes = F.transform(
        F.split(F.coalesce(text, F.lit("")), SECTION_BREAK),
        lambda section: F.transform(F.split(section, "\n"), _digest),
    )
    return F.transform(
        hashes, lambda own: F.struct(_digest(F.concat_ws("", own)).alias("hash"), own.alias("paragraphs"))
    )


def fingerprint(text: Column) -> Column:
    """The root's hash as 64 hex digits. NULL text counts as empty; equal texts have equal fingerprints."""
    return _digest(F.concat_ws("", F.transform(sections(text), lambda section: section["hash"])))


def passages(text: Column) -> Column:
    """The distinct hashes of a text's passages: the leaves that likeness compares. Empty for empty text."""
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PASSAGE), F.lit(0))
    return F.array_distinct(F.transform(found, lambda passage: F.xxhash64(passage)))


def likeness(ours: Column, theirs: Column) -> Column:
    """From 0 (no passage in common) to 1 (the same passages), for two columns of ``passages``.

    Twice the common leaves over all leaves of both; two empty texts are alike.
    """
    leaves = F.size(ours) + F.size(theirs)
    return F.when(leaves == 0, 1.0).otherwise(2.0 * F.size(F.array_intersect(ours, theirs)) / leaves)


def edited_paragraphs(old: Column, new: Column) -> Column:
    """Where the text behind ``new`` differs from that behind ``old``, two columns of ``sections``.

    Follows the branches that differ: an array of (``section``, ``paragraph``),
    both from 0, of the new text's paragraphs that the old text has nowhere.
    Sections whose hash the old tree has are skipped whole.
    """
    old_sections = F.transform(old, lambda section: section["hash"])
    old_paragraphs = F.flatten(F.transform(old, lambda section: section["paragraphs"]))
    edits = F.transform(
        new,
        lambda section, i: F.when(F.array_contains(old_sections, section["hash"]), F.array()).otherwise(
            F.filter(
                F.transform(
                    section["paragraphs"],
                    lambda own, k: F.when(
                        ~F.array_contains(old_paragraphs, own), F.struct(i.alias("section"), k.alias("paragraph"))
                    ),
                ),
                lambda edit: edit.isNotNull(),
            )
        ),
    )
    return F.flatten(edits)


def fingerprint_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``fingerprint``, ``sections`` and ``passages`` of a text column.

    One narrow projection: nothing is shuffled, and columns that a query doesn't
    read aren't computed. Existing columns of these names are replaced.
    """
    column = F.col(text)
    return docs.withColumns({"fingerprint": fingerprint(column), "sections": sections(column), "passages": passages(column)})
