"""Teacher-name cleaning as native Spark column expressions.

Exports type teacher names by hand: any case, doubled or exotic blanks,
notes in brackets, and word orders that differ from the roster.  The roster
join only works on the cleaned spelling, so every step below reproduces the
exact rule the reports rely on:

1. title case per run of cased letters (``o'neil mary-ann`` -> ``O'Neil Mary-Ann``),
2. delete from the first ``(`` to the last ``)`` on a line, when something lies between,
3. collapse every run of Unicode whitespace to one space,
4. trim both ends,
5. replace a whole name found in the alias list by its canonical spelling.

All steps stay inside the JVM; no Python UDF is involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of cased letters (upper, lower, title) and runs of everything else.
CASED_OR_NOT = r"([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)"

# Every character Python's str.isspace() accepts: Java's \s, the Unicode
# separators (no-break, ideographic, line and paragraph separators ...),
# the information separators 0x1C-0x1F and NEL.
WHITESPACE = r"[\s\p{Z}\x0B\x1C-\x1F\x85]"

# From the first "(" to the last ")" of a line, at least one character between.
PARENTHETICAL = r"\([^\n]+\)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_case(c: Column | str) -> Column:
    """Upper-case the first letter of each run of cased letters, lower-case the rest.

    Unlike ``initcap``, a word restarts after any non-letter (apostrophe,
    hyphen, digit), which is how the roster spells names.
    """
    pieces = F.regexp_extract_all(_col(c), F.lit(CASED_OR_NOT), 1)
    titled = F.transform(
        pieces,
        lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.lower(F.substring(w, 2, 1 << 30))),
    )
    return F.when(_col(c).isNotNull(), F.array_join(titled, ""))


def strip_parenthetical(c: Column | str) -> Column:
    """Delete bracketed notes such as ``(sub)``; greedy, so ``A (x) B (y)`` loses ``B``."""
    return F.regexp_replace(_col(c), PARENTHETICAL, "")


def collapse_whitespace(c: Column | str) -> Column:
    """Turn every run of Unicode whitespace into a single space."""
    return F.regexp_replace(_col(c), WHITESPACE + "+", " ")


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace (tabs and no-break spaces too)."""
    return F.regexp_replace(_col(c), "^" + WHITESPACE + "+|" + WHITESPACE + "+$", "")


def normalize_name(c: Column | str) -> Column:
    """Steps 1-4 of name cleaning: case, bracketed notes, whitespace; no aliases."""
    return F.trim(collapse_whitespace(strip_parenthetical(title_case(c))))


def light_name(c: Column | str) -> Column:
    """Cleaning of the older branch report: title case and outer whitespace only."""
    return strip_whitespace(title_case(c))
