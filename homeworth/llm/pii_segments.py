"""Candidate span generation and segment-level feature extraction for PII detection."""

import re
from collections.abc import Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import xxhash

from homeworth.llm.pii_patterns import LUHN_DOUBLES
from homeworth.llm.semi_markov import FEATURE_BITS, Lattice
from homeworth.llm.text_arrays import scramble

# Maximum entity length, and the maximum distance in tokens from a cue word to the start of an entity.
MAX_TOKENS = 24
MAX_WORDS = 9
MAX_CHARS = 160
CUE_WINDOW_TOKENS = 5

# Cue words that typically precede PII.
CUES = {
    "title": "mr mrs ms miss dr prof herr frau monsieur madame mme señor señora",
    "naming": "name dear signed regards sincerely",
    "secret": "password passwd pwd passphrase secret token key apikey bearer",
}

# Words used as lexical features. Out-of-vocabulary words are represented only by shape, which is language-independent.
VOCABULARY = {
    **CUES,
    "spelled": "at dot",
    "domain": "com org net edu gov info io",
    "street": "street st avenue ave road rd lane drive boulevard blvd way court square",
    "calling": "phone tel telephone call mobile cell fax",
    "banking": "account acct iban card visa ssn passport",
    "birth": "born birth birthday dob",
    "month": "january february march april may june july august september october november december",
    "impersonal": "version release isbn order invoice page pages commit sha checksum section",
    "body": "license licence commons foundation university institute company inc ltd",
    "joining": "is was on of the my me number van von de and",
}

_SPELLED_SYMBOL_WORDS = VOCABULARY["spelled"].split()
_TRIGGER_WORDS = "|".join(_SPELLED_SYMBOL_WORDS + " ".join(CUES.values()).split())

# Arrow regex for skipping texts cheaply. Matches every text with a trigger token, plus some false positives.
TRIGGER_PREFILTER_PATTERN = rf"\pN|@|(?:^|[^a-zA-Z])(?i:{_TRIGGER_WORDS})(?:$|[^a-zA-Z])|\p{{Lu}}\pL*[\pZ\pC]+\p{{Lu}}"

_TOKEN = re.compile(r"[^\W_]+|\S")
_WORD_TO_GROUP = {
    word: group for group, words in VOCABULARY.items() for word in words.split()
}
_TOKEN_CLASSES = (
    *VOCABULARY,
    "digits",
    "lower",
    "capitalised",
    "upper",
    "mixed",
    *"@.-:/(+,",
    "mark",
)
_NO_GAP, _SPACE, _LINE_BREAK = range(3)
_HASH_BASE = 0x100000001B3
_TRIGGER_ROLE_PATTERN = re.compile("s|CC+")


class Segments(NamedTuple):
    """A lattice with the text index and code point offsets of each edge."""

    lattice: Lattice
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray


def build_candidate_segments(texts: Sequence[str]) -> Segments:
    tokens = _Tokens(texts)
    first, last = tokens.candidates()
    features = _extract_features(tokens, first, last)
    first, last = (
        np.concatenate([bound, np.arange(len(tokens.text))]) for bound in (first, last)
    )
    text_idx = tokens.text[first]
    bounds = tokens.offsets + np.arange(len(texts) + 1)
    lattice = Lattice(
        bounds[:-1], bounds[1:] - 1, first + text_idx, last + 1 + text_idx, features
    )
    return Segments(lattice, text_idx, tokens.start[first], tokens.end[last])


def find_trigger_ranges(text: str) -> list[tuple[int, int]]:
    """Return the token ranges of triggers: PII indicators, cue words and runs of capitalised words.

    Every candidate segment contains or follows a trigger.
    """
    return [
        match.span()
        for match in _TRIGGER_ROLE_PATTERN.finditer(
            "".join(map(_token_role, _TOKEN.findall(text)))
        )
    ]


def token_starts(text: str) -> list[int]:
    return [match.start() for match in _TOKEN.finditer(text)]


@lru_cache(1 << 17)
def _token_role(token: str) -> str:
    is_indicator, is_cue, is_capitalised = _token_flags(token)
    return "s" if is_indicator or is_cue else "C" if is_capitalised else "."


def _token_flags(token: str) -> tuple[bool, bool, bool]:
    """Return whether a token is a PII indicator, a cue word and a capitalised word.

    Indicators are "@", spelled-out symbols ("at", "dot") and tokens that contain a digit.
    """
    word, is_alpha = token.lower(), token.isalpha()
    is_indicator = (
        word == "@"
        or word in _SPELLED_SYMBOL_WORDS
        or (not is_alpha and token.isalnum())
    )
    return (
        is_indicator,
        _WORD_TO_GROUP.get(word) in CUES,
        is_alpha and token[0].isupper() and not token.isupper(),
    )


def _token_attributes(token: str) -> tuple[int, ...]:
    """Return a token's class index, shape hash, form hash and four flags.

    The form is the lower-cased token if it is in the vocabulary, and its shape otherwise.
    """
    if token.isascii() and token.isdigit():
        kind, shape = "digits", f"digits {min(len(token), 20)}"
    elif not token.isalnum():
        kind, shape = token if token in _TOKEN_CLASSES else "mark", (
            token if token.isascii() else "mark"
        )
    elif token.isalpha():
        kind = shape = (
            "lower"
            if not token[0].isupper()
            else "upper" if token.isupper() else "capitalised"
        )
    else:
        kind, shape = "mixed", f"mixed {min(len(token), 32).bit_length()}"
    group = _WORD_TO_GROUP.get(token.lower())
    hashes = (
        xxhash.xxh32_intdigest(name.encode())
        for name in (shape, token.lower() if group else shape)
    )
    return (
        _TOKEN_CLASSES.index(group or kind),
        *hashes,
        token.isalnum(),
        *_token_flags(token),
    )


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [np.zeros(1, values.dtype), np.cumsum(values, dtype=values.dtype)]
    )


class _Tokens:
    """Flat token arrays for a batch of texts. A token is an alphanumeric run or any other non-whitespace character."""

    def __init__(self, texts: Sequence[str]):
        joined = "\n".join(texts)
        text_starts = _prefix_sums(
            np.array([len(text) + 1 for text in texts], np.int64)
        )
        matches = list(_TOKEN.finditer(joined))
        self.start, self.end = (
            np.array([match.span() for match in matches], np.int64).reshape(-1, 2).T
        )
        token_to_id = {}
        token_ids = [
            token_to_id.setdefault(match[0], len(token_to_id)) for match in matches
        ]
        attributes = (
            np.array(list(map(_token_attributes, token_to_id)), np.int64)
            .reshape(-1, 7)[token_ids]
            .T
        )
        (
            self.kind,
            self.shape,
            self.form,
            self.is_word,
            self.holds_sign,
            self.is_cue,
            self.is_capitalised,
        ) = attributes

        code_points = np.frombuffer(joined.encode("utf-32-le"), np.int32)
        is_digit = (code_points >= ord("0")) & (code_points <= ord("9"))
        self.digits = code_points[is_digit] - ord("0")
        self.digits_before = _prefix_sums(is_digit.astype(np.int64))[
            np.append(self.start, len(code_points))
        ]
        line_idx = _prefix_sums((code_points == ord("\n")).astype(np.int64))[self.start]
        follows_space = self.start > np.append(0, self.end)[:-1]
        self.gap = np.append(
            np.where(np.diff(line_idx, prepend=-1) > 0, _LINE_BREAK, follows_space),
            _LINE_BREAK,
        )

        self.offsets = np.searchsorted(self.start, text_starts)
        self.text = np.repeat(np.arange(len(texts)), np.diff(self.offsets))
        self.start, self.end = (
            self.start - text_starts[self.text],
            self.end - text_starts[self.text],
        )

    def latest(self, mask: np.ndarray) -> np.ndarray:
        """Return each token's distance to the previous ``mask`` match in its text, or 0 if none is in the cue window."""
        idx = np.arange(len(mask))
        prev_idx = np.append(-1, np.maximum.accumulate(np.where(mask, idx, -1)))[:-1]
        return np.where(
            (prev_idx >= self.offsets[self.text])
            & (idx - prev_idx <= CUE_WINDOW_TOKENS),
            idx - prev_idx,
            0,
        )

    def beside(self, values: np.ndarray, token: np.ndarray, step: int) -> np.ndarray:
        """Return ``values`` at index ``token + step``, or -1 where that index is outside the token's text."""
        in_text = (token + step >= self.offsets[self.text[token]]) & (
            token + step < self.offsets[self.text[token] + 1]
        )
        return np.where(in_text, values[np.where(in_text, token + step, token)], -1)

    def candidates(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last token index of each candidate segment.

        A candidate lies on one line, is within the length limits, and contains a PII indicator, follows a cue word or
        consists of two or more capitalised words.
        """
        starts = np.flatnonzero(
            self.is_word
            | np.isin(self.kind, [_TOKEN_CLASSES.index(char) for char in "+("])
        )
        first = np.repeat(starts, MAX_TOKENS)
        last = (starts[:, None] + np.arange(MAX_TOKENS)).ravel()
        ends_on_word = np.append(self.is_word, np.zeros(MAX_TOKENS))[last] > 0
        first = first[ends_on_word]
        last = last[ends_on_word]
        line_idx, word_idx = (
            np.cumsum(gaps) for gaps in (self.gap == _LINE_BREAK, self.gap != _NO_GAP)
        )
        cum_indicators = _prefix_sums(self.holds_sign)
        cum_capitalised = _prefix_sums(self.is_capitalised)
        in_limits = (word_idx[last] - word_idx[first] < MAX_WORDS) & (
            self.end[last] - self.start[first] <= MAX_CHARS
        )
        has_trigger = (cum_indicators[last + 1] > cum_indicators[first]) | (
            self.latest(self.is_cue)[first] > 0
        )
        has_trigger |= (last > first) & (
            cum_capitalised[last + 1] - cum_capitalised[first] > last - first
        )
        keep = (line_idx[last] == line_idx[first]) & in_limits & has_trigger
        return first[keep], last[keep]


def _sequence_hashes(
    values: np.ndarray, first: np.ndarray, last: np.ndarray
) -> np.ndarray:
    """Compute a polynomial hash of ``values[first:last + 1]`` for each pair of bounds."""
    powers, inverses = (
        np.cumprod(np.full(len(values) + 1, base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
    )
    sums = _prefix_sums(scramble(values.astype(np.uint64) + np.uint64(1)) * powers[:-1])
    return (sums[last + 1] - sums[first]) * inverses[first]


def _passes_luhn(tokens: _Tokens, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    doubled = np.array(LUHN_DOUBLES)[tokens.digits]
    idx = np.arange(len(tokens.digits))
    sums = np.array(
        [
            _prefix_sums(np.where(idx % 2 == parity, doubled, tokens.digits))
            for parity in (0, 1)
        ]
    )
    low = tokens.digits_before[first]
    high = tokens.digits_before[last + 1]
    return (sums[high % 2, high] - sums[high % 2, low]) % 10 == 0


def _extract_features(
    tokens: _Tokens, first: np.ndarray, last: np.ndarray
) -> np.ndarray:
    def count_tokens(kind: str) -> np.ndarray:
        cum_counts = _prefix_sums(
            (tokens.kind == _TOKEN_CLASSES.index(kind)).astype(np.int32)
        )
        return cum_counts[last + 1] - cum_counts[first]

    def hash_pattern(values: np.ndarray) -> np.ndarray:
        return _sequence_hashes(values * 3 + tokens.gap[:-1], first + 1, last) + values[
            first
        ].astype(np.uint64)

    shape_hashes = hash_pattern(tokens.shape)
    kind_hashes = hash_pattern(tokens.kind)
    kind_bitmask = sum(
        (count_tokens(kind) > 0).astype(np.int64) << bit
        for bit, kind in enumerate(_TOKEN_CLASSES)
    )
    num_digits = np.minimum(
        tokens.digits_before[last + 1] - tokens.digits_before[first], 24
    )
    cum_gaps = np.cumsum(tokens.gap != _NO_GAP)
    num_gaps = cum_gaps[last] - cum_gaps[first]
    len_bin = np.minimum((tokens.end[last] - tokens.start[first]) // 4, 10)
    keyword_distance = tokens.latest(tokens.kind < _TOKEN_CLASSES.index("joining"))[
        first
    ]
    keyword_group = np.where(
        keyword_distance > 0, tokens.kind[first - keyword_distance], -1
    )
    prev_form, prev2_form = (
        tokens.beside(tokens.form, first, -step) for step in (1, 2)
    )
    next_form, next2_form = (tokens.beside(tokens.form, last, step) for step in (1, 2))
    left_context = (prev_form, tokens.gap[first])
    right_context = (next_form, tokens.gap[last + 1])
    run_ids = np.cumsum((tokens.is_capitalised == 0) | (tokens.gap[:-1] == _LINE_BREAK))
    capitalised_run_len = np.minimum(
        np.bincount(run_ids, tokens.is_capitalised)[run_ids] * tokens.is_capitalised, 5
    )
    templates = [
        (last - first,),
        (shape_hashes,),
        (kind_hashes,),
        (kind_bitmask,),
        (kind_bitmask, num_digits),
        (kind_bitmask, num_gaps),
        (num_digits, (num_digits >= 13) & _passes_luhn(tokens, first, last)),
        (num_gaps, len_bin),
        (count_tokens("lower"), count_tokens("capitalised"), num_gaps),
        (tokens.form[first],),
        (tokens.form[last],),
        left_context,
        right_context,
        (*left_context, prev2_form),
        (*right_context, next2_form, tokens.beside(tokens.gap, last, 2)),
        (*left_context, tokens.kind[first]),
        (*right_context, tokens.kind[last]),
        (keyword_group, keyword_distance),
        (keyword_group, keyword_distance, prev_form),
        (keyword_group, kind_hashes),
        (keyword_group, kind_bitmask),
        (capitalised_run_len[first], capitalised_run_len[last]),
        (capitalised_run_len[first], kind_hashes),
    ]
    columns = []
    for template_idx, parts in enumerate(templates):
        hashes = np.full(len(first), template_idx + 1, np.uint64)
        for part in parts:
            hashes = scramble(hashes) + part.astype(np.uint64)
        columns.append(
            (scramble(hashes) >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)
        )
    return np.column_stack(columns)
