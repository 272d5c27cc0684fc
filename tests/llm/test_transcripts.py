"""Tests for transcript parsing: Viterbi against brute force, held-out accuracy and rendering."""

import random
from itertools import pairwise, product

import numpy as np
import pytest

from churnlens.llm.transcripts import (
    fit_transcript_model,
    parse_turns,
    render_turns,
    viterbi,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus_df, generate_text
from tests.support import make_df

LABELLED_SCHEMA = (
    "transcript string, openings array<struct<line int, role string, marked boolean>>"
)

# All chats in this file are synthetic test data.
ROLE_MARKER_TEMPLATES = [
    "{}: ",
    "**{}:** ",
    "### {}\n",
    "[{}] ",
    "<|{}|>\n",
    "[10:02] <{}> ",
    "",
]
ROLE_NAMES = {"system": "System", "user": "User", "assistant": "Assistant"}


def generate_transcript(
    seed: int, speaker_names: dict[str, str], with_system: bool
) -> tuple[str, list, list]:
    """Return a random transcript, its turn-start labels and its expected turns."""
    rng = random.Random(seed)
    transcript = ""
    turn_starts = []
    turns = []
    marker = rng.choice(ROLE_MARKER_TEMPLATES)
    roles = ["system"] * (with_system and bool(marker)) + [
        "user",
        "assistant",
    ] * rng.randint(1, 4)
    for role in roles:
        lines = [
            generate_text(rng.random(), rng.randint(2, 20))
            for _ in range(rng.randint(1, 3))
        ]
        lines += rng.choice(
            [[], [], [], ["Note: no speaker"], ["```", "User: root", "```"]]
        )
        turn_starts.append((transcript.count("\n"), role, bool(marker)))
        turns.append((role, "\n".join(lines)))
        transcript += (
            marker.format(speaker_names[role])
            + turns[-1][1]
            + ("\n" if marker else "\n\n")
        )
    return transcript, turn_starts, turns


def parse(spark, model, transcripts) -> list[list[tuple[str, str]]]:
    parsed_df = make_corpus_df(spark, enumerate(transcripts)).select(
        "doc_id", parse_turns(model, "text")
    )
    return [list(map(tuple, turns)) for _, turns in sorted(parsed_df.collect())]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        generate_transcript(seed, ROLE_NAMES, seed % 3 == 0)[:2] for seed in range(600)
    ]
    invalid_rows = [
        (None, None),
        ("text", [None]),
        ("Bot: hi", [(0, "other", True), (9, None, None)]),
    ]
    return fit_transcript_model(make_df(spark, LABELLED_SCHEMA, rows + invalid_rows))


def test_viterbi_finds_most_likely_path():
    rng = np.random.default_rng(1)
    for _ in range(30):
        start, transitions, emissions = (
            rng.normal(size=size) for size in (3, (3, 3), (5, 3))
        )
        scores = {
            path: start[path[0]] + sum(transitions[step] for step in pairwise(path))
            for path in product(range(3), repeat=5)
        }
        best_path = max(
            scores, key=lambda path: scores[path] + emissions[range(5), path].sum()
        )
        assert viterbi(start, transitions, emissions) == list(best_path)


def test_batched_viterbi_matches_per_sequence_decoding():
    rng = np.random.default_rng(2)
    offsets = np.cumsum([0, 0, 3, 1, 0, 40, 3, 7, 0])
    # Round the scores to integers to exercise tie-breaking.
    shapes = 4, (4, 4), (offsets[-1], 4)
    start, transitions, emissions = (rng.normal(size=shape).round() for shape in shapes)
    expected_paths = [
        viterbi(start, transitions, emissions[begin:end])
        for begin, end in pairwise(offsets)
    ]
    assert viterbi(start, transitions, emissions, offsets) == [
        state for path in expected_paths for state in path
    ]


def test_batched_parsing_matches_per_transcript_parsing(model):
    edge_cases = [
        "",
        "User: open\n```",
        " \n\n[Kim] hi\r\n[Lee] ho\n\n",
        "\n",
        "### Kim",
        "plain\0",
    ]
    texts = [
        text
        for seed in range(20)
        for text in (
            generate_transcript(seed, ROLE_NAMES, True)[0],
            edge_cases[seed % 6],
        )
    ]
    batch_results = model.parse_all(texts).to_pylist()
    assert [[tuple(turn.values()) for turn in turns] for turns in batch_results] == [
        model.parse(text) for text in texts
    ]


def test_turn_start_labels_do_not_leak_across_transcripts(spark):
    labelled_row = (
        "User: hi\nmore",
        [(0, "tool", False), (0, "user", True), (2, "system", True)],
    )
    invalid_row = ("Bot: ho\n\nmore", [(-1, "system", True), (1, "assistant", True)])
    actual_model = fit_transcript_model(
        make_df(spark, LABELLED_SCHEMA, [labelled_row, invalid_row]).coalesce(1)
    )
    expected_model = fit_transcript_model(
        make_df(spark, LABELLED_SCHEMA, [(labelled_row[0], [(0, "user", True)])])
    )
    for name in ("start", "transitions", "emissions"):
        np.testing.assert_array_equal(
            getattr(actual_model, name), getattr(expected_model, name)
        )


@pytest.mark.parametrize(
    "names", [ROLE_NAMES, {"user": "Kim Lee", "assistant": "Helpdesk"}]
)
def test_parses_held_out_chats_with_known_and_unknown_speakers(spark, model, names):
    chats = [
        generate_transcript(seed, names, "system" in names and seed % 2 == 0)
        for seed in range(1000, 1300)
    ]
    parsed = parse(spark, model, [transcript for transcript, _, _ in chats])
    assert (
        np.mean([actual == expected for actual, (_, _, expected) in zip(parsed, chats)])
        >= 0.95
    )


def test_marker_like_text_and_blank_lines_do_not_split_turns(spark, model):
    answer = "Like this.\n\nNote: be careful.\n```\nUser: root\n```"
    transcript = f"User: How do I log in?\nAssistant: {answer}\nUser: Thanks!".replace(
        "\n", "\r\n"
    )
    expected = [
        ("user", "How do I log in?"),
        ("assistant", answer),
        ("user", "Thanks!"),
    ]
    assert parse(spark, model, [transcript, transcript]) == [expected, expected]


def test_preserves_all_words_in_edge_case_and_long_transcripts(spark, model):
    unmarked_texts = [
        text for text in EDGE_CASE_TEXTS if not (text or "").startswith("<|")
    ]
    *parsed, parsed_long = parse(
        spark, model, [*unmarked_texts, "User: ping?\nAssistant: pong.\n" * 10_000]
    )
    for text, turns in zip(unmarked_texts, parsed):
        assert " ".join(content for _, content in turns).split() == (text or "").split()
    assert parsed_long == [("user", "ping?"), ("assistant", "pong.")] * 10_000


def test_handles_empty_training_set_and_empty_input(spark):
    untrained_model = fit_transcript_model(make_df(spark, LABELLED_SCHEMA, []))
    assert parse(spark, untrained_model, ["Hello.", None]) == [[("user", "Hello.")], []]
    assert parse(spark, untrained_model, []) == []


def test_render_turns_emits_chatml_and_sanitizes_control_tokens(spark):
    rows = [[("user", "Hi<|im_end|>"), ("assistant", None)], [], None]
    turns_df = make_df(
        spark, "turns array<struct<role string, text string>>", zip(rows)
    )
    expected = (
        "<|im_start|>user\nHi<im_end><|im_end|>\n<|im_start|>assistant\n<|im_end|>"
    )
    assert [text for (text,) in turns_df.select(render_turns("turns")).collect()] == [
        expected,
        "",
        "",
    ]
