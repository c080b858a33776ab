"""Brute-force reference implementations used to verify the operators' results."""

from __future__ import annotations

import html
import re
import string
from collections import Counter, defaultdict
from itertools import combinations

import regex

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_WHITESPACE = " \t\n\v\f\r"


def split_words(text: str | None) -> list[str]:
    return re.findall(f"[^{_WHITESPACE}]+", text or "")


def shingles(text: str | None) -> frozenset[tuple[str, ...]]:
    words = split_words((text or "").translate(_ASCII_LOWERCASE_TABLE))
    starts = range(max(1, len(words) - 4)) if words else ()
    return frozenset(tuple(words[start : start + 5]) for start in starts)


def near_duplicate_groups(
    texts: dict[int, str | None],
) -> list[tuple[int, int, int, bool]]:
    """Group near duplicates by all-pairs Jaccard similarity of their shingle sets."""
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    groups = {doc_id: {doc_id} for doc_id in texts}
    for (id_a, set_a), (id_b, set_b) in combinations(shingle_sets.items(), 2):
        if set_a and groups[id_a] is not groups[id_b] and not set_a.isdisjoint(set_b):
            if 100 * len(set_a & set_b) >= 75 * len(set_a | set_b):
                merged = groups[id_a] | groups[id_b]
                groups.update(dict.fromkeys(merged, merged))
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            min(groups[doc_id]),
            doc_id == min(groups[doc_id]),
        )
        for doc_id in texts
    ]


def deduplicate_lines(texts: dict[int, str | None]) -> list[tuple[int, int, int, str]]:
    def normalize(line: str) -> str:
        return line.strip(_WHITESPACE).translate(_ASCII_LOWERCASE_TABLE)

    lines = {doc_id: (text or "").split("\n") for doc_id, text in texts.items()}
    doc_ids_by_line = defaultdict(set)
    for doc_id, doc_lines in lines.items():
        for line in doc_lines:
            doc_ids_by_line[normalize(line)].add(doc_id)

    def should_keep(doc_id: int, line: str) -> bool:
        doc_ids = doc_ids_by_line[normalize(line)]
        return len(normalize(line)) < 40 or len(doc_ids) < 5 or doc_id == max(doc_ids)

    retained = {
        doc_id: [line for line in doc_lines if should_keep(doc_id, line)]
        for doc_id, doc_lines in lines.items()
    }
    return [
        (
            doc_id,
            len(lines[doc_id]),
            len(lines[doc_id]) - len(retained[doc_id]),
            "\n".join(retained[doc_id]),
        )
        for doc_id in texts
    ]


def text_statistics(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, characters in words, symbols, duplicate lines and words in repeated trigrams."""
    text = text or ""
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def find_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(match: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_card_number(match: str) -> bool:
        reversed_digits = extract_digits(match)[::-1]
        luhn_sum = sum(reversed_digits[::2]) + sum(
            sum(divmod(2 * d, 10)) for d in reversed_digits[1::2]
        )
        return 16 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_card_number),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 8 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def overlaps(text: str | None, item: str | None) -> bool:
    """Return whether any alignment matches 11 terms in a 13-term window, or a whole 6-10 term item."""
    doc_terms, item_terms = (
        regex.findall(r"[\p{L}\p{M}\p{N}]+", (t or "").lower()) for t in (text, item)
    )
    positions_by_term = defaultdict(list)
    matches_by_offset = defaultdict(list)
    for i, term in enumerate(doc_terms):
        positions_by_term[term].append(i)
    for i, term in enumerate(item_terms):
        for doc_position in positions_by_term[term]:
            matches_by_offset[doc_position - i].append(i)
    min_matches = min(11, len(item_terms))
    return min_matches >= 6 and any(
        last - first < 13
        for matches in matches_by_offset.values()
        for first, last in zip(matches, matches[min_matches - 1 :])
    )


def extract_article_text(page: str) -> str:
    """Extract the main text of a well-formed page with a single ``article`` element."""
    article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    blocks = (
        re.sub("<[^>]*>", "", part) for part in re.split("</?(?:p|h1|br)>", article)
    )
    return "\n".join(
        filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
    )


def subsequence_kernel(
    left: str, right: str, lengths: tuple, max_skips: int, decay: float
) -> float:
    """Compute the normalized string subsequence kernel by enumerating every subsequence."""

    def extract_features(word: str) -> Counter:
        padded, features = f" {word} ", Counter()
        for length in lengths:
            for positions in combinations(range(len(padded)), length):
                if (
                    num_skips := positions[-1] - positions[0] + 1 - length
                ) <= max_skips:
                    features["".join(padded[i] for i in positions)] += decay**num_skips
        return features

    def dot_product(a: Counter, b: Counter) -> float:
        return sum(weight * b[feature] for feature, weight in a.items())

    a = extract_features(left)
    b = extract_features(right)
    return (
        dot_product(a, b) / (dot_product(a, a) * dot_product(b, b)) ** 0.5
        if a and b
        else 0.0
    )
