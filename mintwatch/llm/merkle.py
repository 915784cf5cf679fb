"""Merkle trees over the sections, paragraphs and clauses of a text.

Sections end at blank lines, paragraphs at line breaks and clauses at
punctuation or after 64 characters, so that an edit leaves the beginning of a text
without punctuation as it was. Each clause is hashed, and each node above is the hash of its
children, so two texts are equal if their roots are, and an edit is located by
following the branches that differ. The fingerprint is the tree as text: the
root, then the clause hashes with ``,`` between clauses, ``;`` between
paragraphs and ``/`` between sections.

A null text counts as empty; all empty texts share one fingerprint. These are column
expressions, so an empty table stays empty and no column name can clash.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECTION, PARAGRAPH, CLAUSE = r"(?<=\n\n)", r"(?<=\n)", r"(?<=[.,;:!?])|(?<=\G.{64})"


def tree(text: Column) -> Column:
    """Sections of paragraphs of clause hashes. Separators belong to the hash, so that equal trees mean equal texts."""
    text = F.coalesce(text, F.lit(""))
    sections = F.split(text, SECTION)
    return F.transform(
        sections, lambda section: F.transform(F.split(section, PARAGRAPH), lambda paragraph: F.transform(F.array_remove(F.split(paragraph, CLAUSE), ""), lambda clause: F.xxhash64(clause)))
    )


def node(children: Column) -> Column:
    """Hash of a node over the hashes of its children."""
    return F.xxhash64(children)


def root(sections: Column) -> Column:
    """Hash of the whole tree, through its paragraph and section nodes."""
    return node(F.transform(sections, lambda section: node(F.transform(section, node))))


def fingerprint(sections: Column) -> Column:
    """The tree as one string that starts with its root."""

    def joined(parts: Column, mark: str, inner) -> Column:
        return F.array_join(F.transform(parts, inner), mark)

    leaves = joined(sections, "/", lambda s: joined(s, ";", lambda p: joined(p, ",", F.hex)))
    return F.concat_ws("|", F.lower(F.hex(root(sections))), F.lower(leaves))


def likeness(a: Column, b: Column) -> Column:
    """Share of different clauses that both trees hold, 0 to 1; 1 for equal trees."""
    a, b = F.flatten(F.flatten(a)), F.flatten(F.flatten(b))
    either = F.size(F.array_union(a, b))
    return F.when(either == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / either)


def changed_sections(a: Column, b: Column) -> Column:
    """Numbers (from 0) of the sections whose branches differ."""
    longer = F.greatest(F.size(a), F.size(b))
    return F.filter(F.sequence(F.lit(0), longer - 1), lambda i: ~F.get(a, i).eqNullSafe(F.get(b, i)))
