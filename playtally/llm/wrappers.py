"""Wrapper induction: infer a union-free regular expression from the pages of one site.

The initial wrapper matches only the first page. Each further page is aligned with it, and every
mismatch generalizes it (Crescenzi, Mecca and Merialdo, 2001): differing texts become a slot, a
recurring block becomes a repeated group, and any other unmatched block becomes optional.
Wrappers are merged with each other in the same way, so tasks can infer them from any subset of the pages.
"""

import json
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

from playtally.llm.markup import TEXT, Element

MAX_TERMS = 1000
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Body text tags. These can repeat freely, whereas layout containers have fixed positions.
FLOW_TAGS = HEADING_TAGS | {TEXT, *"blockquote dd dl dt figure li ol p pre ul".split()}
_WITNESSES = 3
_MAX_LAYOUT_CONTAINERS = 12


@dataclass(slots=True, eq=False)
class Term:
    """A block or text node of a wrapper, with statistics on the content observed at its position.

    ``literal`` is the checksum of the text if it has never varied, and ``witnesses`` holds the checksums of a
    few distinct pages containing it. A repeated group is a ``repeated`` term plus the ``joined`` terms after it.
    """

    label: str
    children: list["Term"]
    sightings: int = 1
    chars: int = 0
    link_chars: int = 0
    literal: int | None = None
    witnesses: Sequence[int] = ()
    optional: bool = False
    repeated: bool = False
    joined: bool = False

    @classmethod
    def of(cls, element: Element, page_checksum: int = 0) -> "Term":
        """Build a wrapper from one element of the page identified by ``page_checksum``."""
        if element.text:
            return cls(
                TEXT,
                [],
                1,
                len(element.text),
                element.link_chars,
                zlib.crc32(element.text.encode()),
                (page_checksum,),
            )
        return cls(
            element.label,
            _collapse_repeats(
                [cls.of(child, page_checksum) for child in element.children]
            ),
        )

    @classmethod
    def from_json(cls, text: str) -> "Term":
        """Deserialize a wrapper written by ``to_json``."""

        def build_term(label: str, children: list, *fields) -> Term:
            return cls(label, [build_term(*child) for child in children], *fields)

        return build_term(*json.loads(text))

    def to_json(self) -> str:
        """Serialize the wrapper to JSON, first trimming it in place to bound its size."""
        self.trim()
        return json.dumps(
            self,
            default=lambda term: [getattr(term, name) for name in term.__match_args__],
        )

    @property
    def is_template_text(self) -> bool:
        """Whether this text has appeared on enough distinct pages without ever varying."""
        return len(self.witnesses) >= _WITNESSES

    def absorb(self, other: "Term") -> None:
        """Generalize this term in place to also match whatever ``other`` does. ``other`` must not be reused."""
        self.sightings += other.sightings
        self.optional |= other.optional
        self.repeated |= other.repeated
        if self.label != TEXT:
            self.children = _merge_terms(self.children, other.children)
            return
        self.chars += other.chars
        self.link_chars += other.link_chars
        if self.literal != other.literal:
            self.literal, self.witnesses = None, ()
        elif self.literal is not None and not self.is_template_text:
            self.witnesses = sorted({*self.witnesses, *other.witnesses})

    def match(self, elements: list[Element]) -> list["Term"]:
        """Return the matching child term for each of ``elements``, or a new term where there is no match."""
        indices_by_label: dict[str, list[int]] = {}
        for child_idx, term in enumerate(self.children):
            indices_by_label.setdefault(term.label, []).append(child_idx)
        if len(indices_by_label) == len(self.children):
            return [
                (
                    self.children[indices_by_label[e.label][0]]
                    if e.label in indices_by_label
                    else Term.of(e)
                )
                for e in elements
            ]
        matches = {
            j: self.children[i] for i, j in _align_terms(self.children, elements)
        }

        def find_best_repeat(idx: int, element: Element) -> Term:
            candidates = [
                self.children[i]
                for i in indices_by_label.get(element.label, ())
                if self.children[i].repeated
            ]
            return max(
                candidates,
                key=lambda t: (
                    _label_similarity(t, element),
                    t is matches.get(idx - 1),
                ),
                default=None,
            )

        for idx, element in enumerate(elements):
            matches[idx] = (
                matches.get(idx) or find_best_repeat(idx, element) or Term.of(element)
            )
        return [matches[idx] for idx in range(len(elements))]

    def trim(self) -> None:
        """Prune the least frequent terms beyond ``MAX_TERMS``. Content they matched is then evaluated per page."""
        frequencies = sorted((term.sightings for term in self._walk()), reverse=True)
        if len(frequencies) > MAX_TERMS:
            for term in self._walk():
                term.children = [
                    child
                    for child in term.children
                    if child.sightings > frequencies[MAX_TERMS]
                ]

    def __str__(self) -> str:
        """The regular expression, such as ``<ul>(<li>SLOT</>)+</>``."""
        if self.label == TEXT:
            return "SLOT" if self.literal is None else "LITERAL"
        parts = [f"({term})?" if term.optional else str(term) for term in self.children]
        for first, last in _repeated_group_spans(self.children):
            parts[first] = "(" + parts[first]
            parts[last] += ")+"
        return f"<{self.label}>{''.join(parts)}</>"

    def _walk(self) -> Iterator["Term"]:
        yield self
        for child in self.children:
            yield from child._walk()


def _merge_terms(left: list[Term], right: list[Term]) -> list[Term]:
    """Merge two term sequences into one that matches whatever either does."""
    if len(left) == 1 == len(right) and left[0].label == right[0].label:
        left[0].absorb(right[0])
        return left
    if len({t.label for t in left}) == len(left) and [
        (t.label, t.joined, t.repeated) for t in left
    ] == [(t.label, t.joined, t.repeated) for t in right]:
        for left_term, right_term in zip(left, right):
            left_term.absorb(right_term)
        return left

    groups = [
        (side[first], side[last])
        for side in (left, right)
        for first, last in _repeated_group_spans(side)
    ]
    merged, positions = [], {}
    for (prev_i, prev_j), (i, j) in pairwise(
        [(-1, -1), *_align_terms(left, right), (len(left), len(right))]
    ):
        for unmatched in left[prev_i + 1 : i] + right[prev_j + 1 : j]:
            unmatched.optional, positions[unmatched] = True, len(merged)
            merged.append(unmatched)
        if i < len(left):
            left[i].absorb(right[j])
            positions[left[i]] = positions[right[j]] = len(merged)
            merged.append(left[i])
    _mark_repeated_groups(
        merged, [(positions[first], positions[last]) for first, last in groups]
    )
    return _collapse_repeats(merged)


def _align_terms(left: Sequence, right: Sequence) -> list[tuple[int, int]]:
    """Return the index pairs of the best sequence alignment by label, weighting matches by content similarity."""
    shared_labels = {block.label for block in left} & {block.label for block in right}
    columns = [
        (j, block) for j, block in enumerate(right) if block.label in shared_labels
    ]
    row = [(0.0, None)] * (len(columns) + 1)
    for i, term in enumerate(left):
        if term.label in shared_labels:
            prev_row, row = row, row[:1]
            for column, (j, block) in enumerate(columns):
                best = (
                    prev_row[column + 1]
                    if prev_row[column + 1][0] >= row[-1][0]
                    else row[-1]
                )
                score, path = prev_row[column]
                if (
                    term.label == block.label
                    and (score := score + 0.1 + _label_similarity(term, block))
                    > best[0]
                ):
                    best = score, ((i, j), path)
                row.append(best)
    pairs, path = [], row[-1][1]
    while path:
        pair, path = path
        pairs.append(pair)
    return pairs[::-1]


def _collapse_repeats(terms: list[Term]) -> list[Term]:
    """Merge each recurring term into its first occurrence, and mark the span from there as a repeated group."""
    if len(terms) < 2 or len({term.label for term in terms}) == len(terms):
        return terms
    collapsed, last_idx_by_label, positions, spans = (
        [],
        {},
        [],
        list(_repeated_group_spans(terms)),
    )
    for term in terms:
        idx = last_idx_by_label.get(term.label)
        if idx is not None and _is_repeat(
            collapsed[idx], term, idx == len(collapsed) - 1, len(terms)
        ):
            collapsed[idx].absorb(term)
        else:
            idx = last_idx_by_label[term.label] = len(collapsed)
            collapsed.append(term)
        positions.append(idx)
    spans = [
        (min(positions[first : last + 1]), max(positions[first : last + 1]))
        for first, last in spans
    ]
    loop_spans = [
        (idx, prev_idx) for prev_idx, idx in pairwise(positions) if idx <= prev_idx
    ]
    _mark_repeated_groups(collapsed, spans + loop_spans)
    counts = Counter(positions)
    for first, last in _repeated_group_spans(collapsed):
        repetitions = 1 + sum(first <= idx <= last for idx, _ in loop_spans)
        for idx in range(first, last + 1):
            collapsed[idx].optional |= counts[idx] < repetitions
    return collapsed


def _is_repeat(earlier: Term, term: Term, is_adjacent: bool, num_siblings: int) -> bool:
    """Return whether ``term`` repeats ``earlier``.

    Unnamed layout containers stay separate unless their count varies between pages.
    """
    tag, _, names = term.label.partition(".")
    if tag in FLOW_TAGS:
        return True
    if not names and num_siblings <= _MAX_LAYOUT_CONTAINERS:
        if not is_adjacent or not (
            earlier.optional or earlier.repeated or term.optional or term.repeated
        ):
            return False
    return _label_similarity(earlier, term) >= 0.5


def _repeated_group_spans(terms: list[Term]) -> Iterator[tuple[int, int]]:
    """Yield the first and last index of each repeated group."""
    for first, term in enumerate(terms):
        if term.repeated and not term.joined:
            last = first
            while last + 1 < len(terms) and terms[last + 1].joined:
                last += 1
            yield first, last


def _mark_repeated_groups(terms: list[Term], spans: list[tuple[int, int]]) -> None:
    """Mark ``spans`` as repeated groups. Overlapping spans merge into one group whose members are all optional."""
    spans = set(spans)
    for term in terms:
        term.repeated = term.joined = False
    for first, last in spans:
        for idx in range(first, last + 1):
            terms[idx].repeated = True
            terms[idx].joined |= idx > first
    for first, last in _repeated_group_spans(terms):
        if sum(first <= start <= last for start, _ in spans) > 1:
            for term in terms[first : last + 1]:
                term.optional = True


def _label_similarity(left: Term | Element, right: Term | Element) -> float:
    """Compute the Jaccard similarity of two blocks' child and grandchild labels."""
    left_labels, right_labels = (
        {
            (child.label, descendant.label)
            for child in block.children
            for descendant in (child, *child.children)
        }
        for block in (left, right)
    )
    return (
        len(left_labels & right_labels) / len(left_labels | right_labels)
        if left_labels or right_labels
        else 1.0
    )
