"""Classify changed paths as source, test or other, and extract the stem used to match them."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Commit check settings: the statuses to include (added, copied, modified, renamed), source and
# test locations, exempt files, and the violation message template.
COUNTED_STATUSES = ("A", "C", "M", "R")
SOURCE_PREFIXES = ("src/", "api/", "pipeline/", "utils/")
ROOT_FILES = ("application.py",)
TEST_PREFIX = "tests/"
CODE_SUFFIX = ".py"
PACKAGE_MARKER = "__init__.py"
VIOLATION_TEMPLATE = "  - %s: no corresponding staged test found in tests/ for '%s'"

# The characters that Python's str methods treat as line breaks and as whitespace.
LINE_BREAKS = "\n\x0b\x0c\r\x1c\x1d\x1e\x85\u2028\u2029"
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


@dataclass(frozen=True)
class Layout:
    """Locations of a repository's source files that require tests."""

    source_prefixes: Sequence[str] = SOURCE_PREFIXES
    root_files: Sequence[str] = ROOT_FILES

    def __or__(self, other: "Layout") -> "Layout":
        """Return the union of the two layouts."""
        return Layout(
            tuple(dict.fromkeys([*self.source_prefixes, *other.source_prefixes])),
            tuple(dict.fromkeys([*self.root_files, *other.root_files])),
        )

    def is_source(self, path: Column) -> Column:
        """Check whether ``path`` is a source file whose changes require a test."""
        prefix_matches = [path.startswith(prefix) for prefix in self.source_prefixes]
        in_source_location = reduce(
            or_, prefix_matches, path.isin(list(self.root_files))
        )
        is_exempt = path.endswith(PACKAGE_MARKER) | path.startswith(TEST_PREFIX)
        return in_source_location & path.endswith(CODE_SUFFIX) & ~is_exempt

    def role(self, path: Column) -> Column:
        """Classify ``path`` as ``source``, ``test`` or ``other``."""
        return (
            F.when(is_test(path), "test")
            .when(self.is_source(path), "source")
            .otherwise("other")
        )


DEFAULT_LAYOUT = Layout()


def is_test(path: Column) -> Column:
    """Check whether ``path`` is a test module."""
    return path.startswith(TEST_PREFIX) & path.endswith(CODE_SUFFIX)


def stripped(text: Column | str) -> Column:
    """Trim leading and trailing whitespace from ``text``, including Unicode whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def parse_listing_paths(listing: Column | str) -> Column:
    """Split a listing into its trimmed, non-blank lines, in order. Null yields an empty array."""
    lines = F.split(F.coalesce(listing, F.lit("")), f"[{LINE_BREAKS}]")
    return F.array_remove(F.transform(lines, stripped), "")


def stem(path: Column | str) -> Column:
    """Return the file name without its last extension. Names such as ``.py`` are unchanged."""
    return F.regexp_replace(
        F.substring_index(path, "/", -1), r"(?s)(?<=.)\.[^.]+\z", ""
    )


def complaint(path: Column | str) -> Column:
    """Format the violation message for a source file with no matching test."""
    return F.format_string(VIOLATION_TEMPLATE, path, stem(path))


def verdict(has_changes: Column, has_sources: Column, has_untested: Column) -> Column:
    """Return the outcome of the commit check for one set of changes."""
    return (
        F.when(has_untested, "rejected")
        .when(has_sources, "passed")
        .when(has_changes, "no_source")
        .otherwise("no_changes")
    )


def exit_code(outcome: Column) -> Column:
    """Return 1 for verdicts that block a commit, and 0 otherwise."""
    return outcome.isin("error", "rejected").cast("int")
