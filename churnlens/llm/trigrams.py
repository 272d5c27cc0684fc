"""An inverted trigram index, and translation of regular expressions into index queries.

A trigram is three consecutive UTF-8 bytes, with A-Z lowercased. A query is only a prefilter: texts
that fail it cannot match, and texts that pass must still be checked against the regex.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from re import _parser

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from churnlens.llm.batches import concat_text_bytes

_MAX_CHAR_CLASS_SIZE = 8
_MAX_EXACT_STRINGS = 64
_BYTES_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class Query:
    """A boolean query over trigrams and subqueries: AND if ``needs_all``, otherwise OR."""

    needs_all: bool
    parts: frozenset["Query | bytes"]

    def trigrams(self) -> Iterator[bytes]:
        """Yield every trigram in the query and its subqueries."""
        for part in self.parts:
            yield from [part] if isinstance(part, bytes) else part.trigrams()


MATCH_ALL = Query(True, frozenset())


def _all_of(queries: Iterable[Query]) -> Query:
    return Query(True, frozenset(queries) - {MATCH_ALL})


def _any_of(queries: Iterable[Query]) -> Query:
    parts = frozenset(queries)
    return MATCH_ALL if MATCH_ALL in parts else Query(False, parts)


def _as_query(known: set[bytes] | Query) -> Query:
    if isinstance(known, Query):
        return known
    return _any_of(
        Query(
            True, frozenset(text[start : start + 3] for start in range(len(text) - 2))
        )
        for text in known
    )


def _analyse_char_class(members: list) -> set[bytes] | Query:
    chars = set()
    for opcode, value in members:
        if opcode not in (_parser.LITERAL, _parser.RANGE):
            return MATCH_ALL
        first, last = value if opcode is _parser.RANGE else (value, value)
        if last - first >= _MAX_CHAR_CLASS_SIZE:
            return MATCH_ALL
        chars |= {
            chr(code).encode(errors="replace").lower()
            for code in range(first, last + 1)
        }
    return chars if len(chars) <= _MAX_CHAR_CLASS_SIZE else MATCH_ALL


def _analyse_node(opcode: object, value: object) -> set[bytes] | Query:
    match opcode:
        case _parser.LITERAL:
            return _analyse_char_class([(opcode, value)])
        case _parser.IN:
            return _analyse_char_class(value)
        case _parser.AT | _parser.ASSERT | _parser.ASSERT_NOT:
            return {b""}
        case _parser.SUBPATTERN:
            _, added_flags, _, nodes = value
            return MATCH_ALL if added_flags & re.UNICODE else _analyse_sequence(nodes)
        case _parser.BRANCH:
            branches = [_analyse_sequence(nodes) for nodes in value[1]]
            if all(isinstance(branch, set) for branch in branches):
                return set().union(*branches)
            return _any_of(map(_as_query, branches))
        case _parser.MAX_REPEAT | _parser.MIN_REPEAT:
            min_repeats, max_repeats, nodes = value
            if (min_repeats, max_repeats) == (0, 1) and isinstance(
                exact_strings := _analyse_sequence(nodes), set
            ):
                return exact_strings | {b""}
            required_prefix = _analyse_sequence([*nodes] * min(min_repeats, 3))
            return (
                required_prefix
                if min_repeats == max_repeats <= 3
                else _as_query(required_prefix)
            )
    return MATCH_ALL


def _analyse_sequence(nodes: Iterable[tuple]) -> set[bytes] | Query:
    """Return the set of strings the nodes can match, or a query if there are too many to list."""
    required, exact_strings = [], {b""}
    for node in nodes:
        node_result = _analyse_node(*node)
        if isinstance(node_result, Query):
            required += [_as_query(exact_strings), node_result]
            exact_strings = {b""}
        elif len(exact_strings) * len(node_result) > _MAX_EXACT_STRINGS:
            required.append(_as_query(exact_strings))
            exact_strings = node_result
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in node_result
            }
    return _all_of([*required, _as_query(exact_strings)]) if required else exact_strings


def build_trigram_query(pattern: str) -> Query:
    """Build the query a text must satisfy to match ``pattern`` compiled with ``re.ASCII``."""
    return _as_query(_analyse_sequence(_parser.parse(pattern, re.ASCII)))


class TrigramIndex:
    """Maps each given trigram to a sorted posting list of the indices of texts containing it."""

    def __init__(self, texts: pa.Array, trigrams: Iterable[bytes]) -> None:
        data, offsets = concat_text_bytes(pc.ascii_lower(texts))
        is_indexed = np.zeros(1 << 24, bool)
        postings = [np.empty(0, np.int64)]
        is_indexed[[int.from_bytes(trigram) for trigram in trigrams]] = True
        for start in range(0, len(data), _BYTES_PER_BATCH):
            chunk = data[start : start + _BYTES_PER_BATCH + 2].astype(np.int32)
            codes = chunk[:-2] << 16 | chunk[1:-1] << 8 | chunk[2:]
            positions = np.flatnonzero(is_indexed[codes])
            text_idx = np.searchsorted(offsets, start + positions, "right") - 1
            in_bounds = start + positions + 3 <= offsets[text_idx + 1]
            postings.append(
                np.unique(
                    (codes[positions].astype(np.int64) << 32 | text_idx)[in_bounds]
                )
            )
        self._postings = np.unique(np.concatenate(postings))
        self._size = len(texts)

    def candidates(self, query: Query | bytes) -> np.ndarray:
        """Return the indices of texts that satisfy a query, via set operations on posting lists."""
        if isinstance(query, bytes):
            base_key = int.from_bytes(query) << 32
            start, stop = np.searchsorted(
                self._postings, [base_key, base_key + self._size]
            )
            return self._postings[start:stop] - base_key
        if not query.parts:
            return np.arange(self._size)
        postings = sorted(map(self.candidates, query.parts), key=len)
        return reduce(np.intersect1d if query.needs_all else np.union1d, postings)
