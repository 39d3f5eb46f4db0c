"""Chat formatting with loss masks aligned by offsets.

A conversation is rendered as one string and encoded once, exactly as a model will see it. Each turn's
character span is then mapped to token offsets by binary search.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.llm.bpe import StreamEncoder, Vocabulary
from playtally.llm.support import to_list_array, text_or_empty, with_arrow_columns


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``start``, role, ``body``, text, ``end``. The markers are special tokens.

    A marker or ``reserved`` string in a role or text is escaped by inserting a backslash after its first
    character. Strings that already look escaped get another backslash, so escaping is reversible.
    """

    start: str = "<s>"
    body: str = "<|body|>"
    end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<|endoftext|>")

    def extend(self, vocabulary: Vocabulary) -> Vocabulary:
        """Return ``vocabulary`` with the markers as special tokens. Any other special tokens must be reserved."""
        if unreserved := set(vocabulary.specials) - set(self._controls):
            raise ValueError(
                f"texts could forge {sorted(unreserved)}; add them to the template's reserved strings"
            )
        return vocabulary.with_specials((self.start, self.body, self.end))

    def escape(self, text: str) -> str:
        """Escape all control strings in ``text``."""
        return self._escape_points.sub(r"\\", text)

    def unescape(self, text: str) -> str:
        """Reverse ``escape`` and return the original text."""
        return self._escapes.sub("", text)

    def render(self, turns: Iterable[tuple[str, str]]) -> tuple[str, np.ndarray]:
        """Render ``(role, text)`` turns. Return the string and the start and end offsets of each turn's text."""
        rendered, spans, length = [], [], 0
        for role, text in turns:
            header = self.start + self.escape(role) + self.body
            text = self.escape(text)
            rendered += header, text, self.end
            spans.append((length + len(header), length + len(header) + len(text)))
            length = spans[-1][1] + len(self.end)
        return "".join(rendered), np.array(spans, np.int64).reshape(-1, 2)

    def parse(self, rendered: str) -> Iterator[tuple[str, str]]:
        """Parse a rendered conversation back into ``(role, text)`` turns."""
        for turn in rendered.split(self.end)[:-1]:
            role, text = turn.removeprefix(self.start).split(self.body)
            yield self.unescape(role), self.unescape(text)

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.start, self.body, self.end, *self.reserved

    @cached_property
    def _escape_points(self) -> re.Pattern:
        if min(map(len, self._controls)) < 2:
            raise ValueError("control strings need at least two characters")
        return re.compile(
            "|".join(
                rf"(?<={re.escape(c[0])})(?=\\*{re.escape(c[1:])})"
                for c in self._controls
            )
        )

    @cached_property
    def _escapes(self) -> re.Pattern:
        return re.compile(
            "|".join(
                rf"\\(?<={re.escape(c[0])}\\)(?=\\*{re.escape(c[1:])})"
                for c in self._controls
            )
        )


def format_chats(
    turns: DataFrame,
    vocabulary: Vocabulary,
    template: ChatTemplate = ChatTemplate(),
    *,
    learn_roles: Sequence[str] = ("assistant",),
    learn_end_marker: bool = False,
    turns_per_part: int = 1024,
) -> DataFrame:
    """Build training examples from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``part``, the ``formatted`` string, its ``token_ids`` under
    ``template.extend(vocabulary)``, each token's end offset in code points (``token_ends``) and the
    ``loss_mask``. The mask covers the texts of ``learn_roles``, plus their end markers if
    ``learn_end_marker`` is set.

    Each conversation produces one row per ``turns_per_part`` turn numbers, so most fit in one row while
    very long ones are distributed across tasks. No token crosses a marker, so concatenating the parts in
    order gives exactly the encoding of the full conversation.

    A null role or text is treated as empty. Null turn numbers sort first, ties are broken by role and
    text, and duplicate rows are kept as repeated turns. Rows with a null ``conv_id`` form one
    conversation. Other columns are ignored, and text is never truncated.
    """
    vocabulary = template.extend(vocabulary)
    encoder = StreamEncoder(vocabulary)
    # A character split across tokens is attributed to the token containing its first byte.
    chars_per_token = np.zeros(max(vocabulary.tokens) + 1, np.int32)
    for token_id, token in vocabulary.tokens.items():
        chars_per_token[token_id] = sum(byte & 0xC0 != 0x80 for byte in token)

    def format_batch(roles: pa.ListArray, texts: pa.ListArray) -> tuple:
        formatted, ids, ends, masks = [], [], [], []
        for conv_roles, conv_texts in zip(roles.to_pylist(), texts.to_pylist()):
            rendered, spans = template.render(zip(conv_roles, conv_texts))
            loss_spans = spans[[role in learn_roles for role in conv_roles]]
            loss_spans[:, 1] += len(template.end) * learn_end_marker
            formatted.append(rendered)
            ids.append(encoder.encode(rendered))
            ends.append(np.cumsum(chars_per_token[ids[-1]]))
            masks.append(span_mask(ends[-1], loss_spans))
        return (
            formatted,
            to_list_array(ids, np.int32),
            to_list_array(ends, np.int32),
            to_list_array(masks, bool),
        )

    turn = F.col("turn").cast("long")
    part = F.call_function(
        "div", F.coalesce(turn, F.lit(-(1 << 63))), F.lit(turns_per_part)
    ).alias("part")
    message = F.struct(
        turn.alias("turn"),
        text_or_empty("role").alias("role"),
        text_or_empty("text").alias("text"),
    )
    conversations = (
        turns.select("conv_id", part, message.alias("said"))
        .groupBy("conv_id", "part")
        .agg(F.sort_array(F.collect_list("said")).alias("said"))
    )
    schema = "formatted string, token_ids array<int>, token_ends array<int>, loss_mask array<boolean>"
    return with_arrow_columns(
        conversations, format_batch, schema, "said.role", "said.text"
    ).drop("said")


def span_mask(token_ends: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Return a mask of the tokens that end inside any ``(start, end)`` span. Spans must be sorted and disjoint."""
    starts, stops = np.searchsorted(token_ends, spans, side="right").T
    size = len(token_ends) + 1
    return (
        np.cumsum(
            np.bincount(starts, minlength=size) - np.bincount(stops, minlength=size)
        )[:-1]
        > 0
    )
