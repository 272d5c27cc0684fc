"""Parse raw chat transcripts into canonical turns using a hidden Markov model over their lines.

A line's hidden state is its speaker's role and whether it opens a turn with a marker, opens one
without, or continues one. The fixed-size model is fitted on all labelled transcripts with a Spark
aggregation, and Viterbi decoding needs no shuffle. Each task batches the lines of many transcripts,
since vectorized code is inefficient on small arrays.
"""

import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.llm.batches import map_texts, lengths_to_offsets, slices, sanitize_text

ROLES = ("user", "assistant", "system", "tool")
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_PHASES = _MARKED, _UNMARKED, _CONTINUED = range(3)

# Supported speaker markers: Name:, **Name:**, ### Name, [Name], <|name|> and <Name>.
_SPEAKER_NAME_PATTERN = r"([^\W\d_]\w{0,19}(?: \w{1,12})?)"
_MARKER_PATTERNS = (
    rf"{_SPEAKER_NAME_PATTERN}:(?= |$)",
    rf"\*\*{_SPEAKER_NAME_PATTERN}(?::\*\*|\*\*:)",
    rf"#{{1,4}} {_SPEAKER_NAME_PATTERN}(?::|$)",
    rf"\[{_SPEAKER_NAME_PATTERN}\]:?",
    rf"<\|{_SPEAKER_NAME_PATTERN}\|>",
    rf"<{_SPEAKER_NAME_PATTERN}>",
)
_MARKER = re.compile(
    rf"(?:\[\d\d?:\d\d(?::\d\d)?\] )?(?:{'|'.join(_MARKER_PATTERNS)}) ?"
)
_BLANK = -1
_ENDINGS = {"": _BLANK, ".": 1, "?": 2, "!": 3, ":": 4}

# Cardinality of each line feature.
_FEATURES = {
    "name": 4096,
    "speaker": 5,
    "layout": 24,
    "length": 12,
    "ending": 5,
    "is_last": 2,
}
_FEATURE_STARTS = lengths_to_offsets(list(_FEATURES.values()))
# Emission smoothing: the floor on a feature value's probability, relative to its likeliest state.
_DOUBT = 0.002
# Keep slices small, since even a short line needs a few hundred bytes of array memory.
_SLICE_BYTES = 1 << 20


class _TranscriptLines:
    """The flattened lines of a batch of transcripts, with features for the non-blank lines.

    ``bounds`` holds each transcript's start index among all lines, and ``offsets`` its start index
    among the non-blank lines.
    """

    def __init__(self, transcripts: Sequence[str]) -> None:
        transcript_lines = [
            transcript.replace("\r\n", "\n").split("\n") for transcript in transcripts
        ]
        self.texts = [text for texts in transcript_lines for text in texts]
        self.bounds = lengths_to_offsets([len(texts) for texts in transcript_lines])
        endings = np.array(
            [_ENDINGS.get(text.rstrip()[-1:], 0) for text in self.texts], np.int64
        )
        self.numbers = np.flatnonzero(endings != _BLANK)
        self.offsets = np.searchsorted(self.numbers, self.bounds)
        self.owners = np.repeat(np.arange(len(transcript_lines)), np.diff(self.offsets))
        self.is_first = np.diff(self.owners, prepend=-1) != 0
        self._endings = endings[self.numbers]
        self._filled = [
            self.texts[line_number] for line_number in self.numbers.tolist()
        ]
        self.markers = list(map(_MARKER.match, self._filled))
        self.has_marker = np.fromiter(map(bool, self.markers), bool)

    def features(self) -> np.ndarray:
        """Return each line's feature values as one-hot column indices."""
        first_line = self.offsets[self.owners]
        fence_counts = lengths_to_offsets(
            [text.count("```") if "`" in text else 0 for text in self._filled]
        )
        in_fence = (fence_counts[:-1] - fence_counts[first_line]) % 2
        name_hash, speaker_code, marker_kind = self._marker_features(in_fence).T
        is_last = np.diff(self.owners, append=-1) != 0
        after_gap = self.is_first | (np.diff(self.numbers, prepend=0) > 1)
        layout = (
            8 * marker_kind + 4 * self.has_marker[first_line] + 2 * in_fence + after_gap
        )
        _, length_bits = np.frexp(np.fromiter(map(len, self._filled), float))
        values = (
            name_hash,
            speaker_code,
            layout,
            np.minimum(length_bits, 11),
            self._endings,
            is_last,
        )
        return np.column_stack(values) + _FEATURE_STARTS[:-1]

    def _marker_features(self, in_fence: np.ndarray) -> np.ndarray:
        """Return each line's name hash, speaker code and marker kind, or zeros if it has no marker.

        The kind records whether the marker has the same style as the transcript's first marker. The
        speaker code identifies the first, second, a later or the same speaker, so it also works for
        unseen names.
        """
        has_marker = self.has_marker
        current_transcript = None
        flat_values = []
        transcript_indices = self.owners[has_marker].tolist()
        fenced = in_fence[has_marker].tolist()
        for marker, transcript_idx, is_fenced in zip(
            filter(None, self.markers), transcript_indices, fenced
        ):
            style, speaker_code = marker.lastindex, 0
            if transcript_idx != current_transcript:
                current_transcript = transcript_idx
                first_style = style
                speakers = {}
                prev_speaker = None
            name = marker[style].lower()
            if style == first_style and not is_fenced:
                ordinal = min(speakers.setdefault(name, len(speakers) + 1), 3)
                speaker_code = 4 if name == prev_speaker else ordinal
                prev_speaker = name
            name_hash = 1 + zlib.crc32(name.encode()) % (_FEATURES["name"] - 1)
            flat_values += name_hash, speaker_code, 1 + (style == first_style)
        values = np.zeros((len(has_marker), 3), np.int64)
        values[has_marker] = np.array(flat_values, np.int64).reshape(-1, 3)
        return values

    def states(self, openings: pa.Array, roles: Sequence[str]) -> np.ndarray:
        """Return each line's state label from ``openings``, or a negative value if unlabelled."""
        turns = pc.list_flatten(openings)
        line, role, marked = (
            pc.struct_field(turns, name) for name in ("line", "role", "marked")
        )
        transcript_idx = np.repeat(
            np.arange(len(openings)), pc.list_value_length(openings).fill_null(0)
        )
        line = line.fill_null(-1).to_numpy()
        valid_idx = np.flatnonzero(
            (line >= 0) & (line < np.diff(self.bounds)[transcript_idx])
        )
        # Keep the last opening per line. Lines with none use -1, indexing the sentinels added below.
        opening_idx = np.full(len(self.texts), -1)
        np.maximum.at(
            opening_idx,
            self.bounds[transcript_idx[valid_idx]] + line[valid_idx],
            valid_idx,
        )
        opening_idx = opening_idx[self.numbers]
        role = np.append(
            pc.index_in(role, pa.array(roles, role.type)).fill_null(-1), -1
        )
        phase = np.append(
            np.where(marked.fill_null(False), _MARKED, _UNMARKED), _CONTINUED
        )
        sets_role = (opening_idx >= 0) | self.is_first
        turn_start = np.maximum.accumulate(
            np.where(sets_role, np.arange(len(opening_idx)), 0)
        )
        return role[opening_idx[turn_start]] * len(_PHASES) + phase[opening_idx]


def viterbi(
    start: np.ndarray,
    transitions: np.ndarray,
    emissions: np.ndarray,
    offsets: np.ndarray | None = None,
) -> list[int]:
    """Return the most likely state sequence given log probabilities. Ties go to the lower state.

    ``offsets`` splits the emissions into independent sequences, which are decoded as one batch.
    """
    if not len(emissions):
        return []
    offsets = np.array([0, len(emissions)]) if offsets is None else offsets
    lengths = np.diff(offsets)
    # Sort by descending length so that the sequences active at each step form a prefix.
    seq_starts = offsets[np.argsort(-lengths)]
    active_counts = (len(lengths) - np.cumsum(np.bincount(lengths))[:-1]).tolist()
    best_scores = start + emissions[seq_starts[: active_counts[0]]]
    backpointers = np.zeros(emissions.shape, np.int16)
    for step, num_active in enumerate(active_counts[1:], 1):
        positions = seq_starts[:num_active] + step
        path_scores = best_scores[:num_active].T[:, :, None] + transitions[:, None]
        backpointers[positions] = path_scores.argmax(axis=0)
        best_scores[:num_active] = path_scores.max(axis=0) + emissions[positions]
    states = best_scores.argmax(axis=1)
    path = np.empty(len(emissions), np.int64)
    for step, num_active in reversed(list(enumerate(active_counts))):
        positions = seq_starts[:num_active] + step
        path[positions] = states[:num_active]
        states[:num_active] = backpointers[positions, states[:num_active]]
    return path.tolist()


@dataclass(frozen=True)
class TranscriptModel:
    """A hidden Markov model's start, transition and emission log probabilities."""

    roles: Sequence[str]
    start: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def from_counts(cls, roles: Sequence[str], counts: np.ndarray) -> "TranscriptModel":
        """Build a smoothed model from per-state emission, transition and start counts."""
        emission_counts, transitions = np.split(counts, _FEATURE_STARTS[-1:], axis=1)
        emissions = []
        for feature_counts in np.split(emission_counts, _FEATURE_STARTS[1:-1], axis=1):
            frequencies = feature_counts / np.maximum(
                feature_counts.sum(axis=1, keepdims=True), 1
            )
            # An unseen value, such as a new name, is equally likely in every state.
            smoothed = np.where(
                feature_counts.any(axis=0),
                frequencies + _DOUBT * frequencies.max(axis=0),
                1,
            )
            emissions.append(np.log(smoothed))

        role, phase = np.divmod(np.arange(len(counts)), len(_PHASES))
        allowed = (phase != _CONTINUED) | (np.append(role, -1)[:, None] == role)
        transitions = transitions.T + 1 / len(counts)
        transitions = np.where(
            allowed,
            np.log(transitions / (transitions * allowed).sum(axis=1)[:, None]),
            -np.inf,
        )
        return cls(roles, transitions[-1], transitions[:-1], np.hstack(emissions).T)

    def parse(self, transcript: str) -> list[tuple[str, str]]:
        """Parse one transcript into ``(role, text)`` turns."""
        return [
            (turn["role"], turn["text"])
            for turn in self.parse_all([transcript])[0].as_py()
        ]

    def parse_all(self, transcripts: Sequence[str]) -> pa.ListArray:
        """Parse each transcript into a list of turns with ``role`` and ``text`` fields."""
        lines = _TranscriptLines(transcripts)
        emissions = sum(self.emissions[feature] for feature in lines.features().T)
        emissions[~lines.has_marker, _MARKED :: len(_PHASES)] = -np.inf
        states = viterbi(self.start, self.transitions, emissions, lines.offsets)
        role, phase = np.divmod(np.array(states, np.int64), len(_PHASES))

        turn_starts = np.flatnonzero(phase != _CONTINUED)
        texts = lines.texts
        marked_idx = np.flatnonzero(phase == _MARKED)
        for i, line_number in zip(
            marked_idx.tolist(), lines.numbers[marked_idx].tolist()
        ):
            texts[line_number] = texts[line_number][lines.markers[i].end() :]
        # A final turn may include the next transcript's leading blank lines; strip() removes them.
        spans = pairwise([*lines.numbers[turn_starts].tolist(), len(texts)])
        turn_texts = pa.array(
            ["\n".join(texts[start:stop]).strip() for start, stop in spans], pa.string()
        )
        turn_roles = pa.array(self.roles, pa.string()).take(role[turn_starts])
        turns = pa.StructArray.from_arrays([turn_roles, turn_texts], ["role", "text"])
        offsets = pa.array(np.searchsorted(turn_starts, lines.offsets), pa.int32())
        return pa.ListArray.from_arrays(offsets, turns)


def fit_transcript_model(
    labelled: DataFrame, roles: Sequence[str] = ROLES
) -> TranscriptModel:
    """Fit a model on the ``transcript`` and ``openings`` columns of all rows.

    ``openings`` lists each turn's first ``line`` (zero-based), its ``role`` and whether it is
    ``marked``. Lines before the first opening, or with a null or unknown role, are ignored. Rows
    are not deduplicated. With empty input, all roles are equally likely.
    """
    num_states = len(roles) * len(_PHASES)
    num_features = int(_FEATURE_STARTS[-1])
    shape = num_states, num_features + num_states + 1

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_counts = np.zeros(shape, np.int64)
        for transcripts, openings in (batch.columns for batch in batches):
            for row_slice in slices(pc.binary_length(transcripts), _SLICE_BYTES):
                lines = _TranscriptLines(transcripts[row_slice].to_pylist())
                state = lines.states(openings[row_slice], roles)
                prev_state = np.where(lines.is_first, num_states, np.roll(state, 1))
                is_labelled = state >= 0
                has_transition = (state >= 0) & (prev_state >= 0)
                np.add.at(
                    local_counts,
                    (state[is_labelled, None], lines.features()[is_labelled]),
                    1,
                )
                np.add.at(
                    local_counts,
                    (state[has_transition], num_features + prev_state[has_transition]),
                    1,
                )
        yield pa.record_batch(
            [*local_counts.nonzero(), local_counts[local_counts > 0]],
            ["state", "column", "times"],
        )

    partial_counts = labelled.select(
        sanitize_text("transcript").alias("transcript"), "openings"
    ).mapInArrow(count_partition, "state bigint, column bigint, times bigint")
    counts = np.zeros(shape)
    for state, column, total in (
        partial_counts.groupBy("state", "column").sum("times").collect()
    ):
        counts[state, column] = total
    return TranscriptModel.from_counts(roles, counts)


def parse_turns(model: TranscriptModel, transcript: Column | str) -> Column:
    """Parse a transcript column into an array of turns with ``role`` and ``text`` fields.

    Only markers and the whitespace around turns are removed, and CRLF is normalized to LF. A null
    or blank transcript has no turns.
    """

    def parse_batch(transcripts: pa.Array) -> pa.Array:
        return model.parse_all(transcripts.to_pylist())

    return map_texts(
        transcript, parse_batch, "array<struct<role string, text string>>", _SLICE_BYTES
    )


def render_turns(turns: Column | str) -> Column:
    """Render turns as one string, wrapping each in ``TURN_START`` and ``TURN_END``.

    Pipes are stripped from control tokens inside a turn, so its text cannot inject another turn. A
    null role or text is treated as empty, and an empty array renders as an empty string.
    """

    def render_turn(turn: Column) -> Column:
        sanitized = F.regexp_replace(turn["text"], r"<\|(im_start|im_end)\|>", "<$1>")
        text = F.when(turn["text"].contains("<|im_"), sanitized).otherwise(turn["text"])
        return F.concat_ws(
            "", F.lit(TURN_START), turn["role"], F.lit("\n"), text, F.lit(TURN_END)
        )

    return F.concat_ws("\n", F.transform(turns, render_turn))
