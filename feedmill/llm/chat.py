"""Chat formatting with round-trip validation: rendered text is accepted only if it parses back to the same turns.

    conversation = turn*
    turn         = opener " " label separator text closer "\\n"

Inside a label or a text, the escape character makes the next character literal, and an unescaped opener or closer is
an error. Content is first rendered unescaped. If the round trip fails, its delimiters are escaped, and if that also
fails, every character is escaped.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, expr
from pyspark.sql.pandas.types import from_arrow_schema

from feedmill.llm import texts
from feedmill.session import ship_package

_ROWS_PER_BATCH = 256
_SEGMENT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "block": pa.int64(),
        "piece": pa.int64(),
        "formatted": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()})),
    }
)
_AUDIT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


class Turn(NamedTuple):
    """A parsed turn. ``start`` and ``stop`` are the code point offsets of its escaped text in the formatted string."""

    role: str
    text: str
    start: int
    stop: int


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters and role labels of the chat format. Roles missing from ``labels`` use the role name as the label."""

    opener: str = "###"
    separator: str = ": "
    closer: str = "</turn>"
    escape: str = "\\"
    labels: Mapping[str, str] = field(
        default_factory=lambda: {
            "system": "System",
            "user": "User",
            "assistant": "Assistant",
        }
    )
    trained_role: str = "assistant"

    def render(self, turns: Sequence[tuple[str, str]]) -> tuple[str, list[Turn]]:
        """Render ``(role, text)`` pairs, returning the formatted text and the turns parsed back from it."""
        formatted = "".join(
            self._frame(self.labels.get(role, role), text) for role, text in turns
        )
        if (parsed_turns := self._read_back(formatted, turns)) is None:
            formatted = "".join(
                self._escaped_until_identical(role, text) for role, text in turns
            )
            parsed_turns = self._read_back(formatted, turns)
        if parsed_turns is None:
            raise ValueError(
                "The template's markers overlap, so that no escaping makes it readable"
            )
        return formatted, parsed_turns

    def parse(self, formatted: str) -> list[Turn]:
        """Parse turns from left to right, without backtracking. Raises ``ValueError`` on malformed input."""
        turns, position = [], 0
        while position < len(formatted):
            label_start = _consume_literal(formatted, position, f"{self.opener} ")
            label_stop = _find_unescaped_token(
                self._label_tokens, formatted, label_start
            )
            start = _consume_literal(formatted, label_stop, self.separator)
            stop = _find_unescaped_token(self._text_tokens, formatted, start)
            position = _consume_literal(formatted, stop, f"{self.closer}\n")
            label = formatted[label_start:label_stop]
            role = self._roles[label] if label in self._roles else self.unescape(label)
            turns.append(Turn(role, self.unescape(formatted[start:stop]), start, stop))
        return turns

    def unescape(self, content: str) -> str:
        return (
            re.sub(f"(?s){re.escape(self.escape)}(.)", r"\1", content)
            if self.escape in content
            else content
        )

    def _frame(self, label: str, text: str) -> str:
        return f"{self.opener} {label}{self.separator}{text}{self.closer}\n"

    def _read_back(
        self, formatted: str, turns: Sequence[tuple[str, str]]
    ) -> list[Turn] | None:
        try:
            parsed_turns = self.parse(formatted)
        except ValueError:
            return None
        return (
            parsed_turns
            if [(turn.role, turn.text) for turn in parsed_turns] == list(turns)
            else None
        )

    def _escaped_until_identical(self, role: str, text: str) -> str:
        for content in self._escalations(text, self.opener, self.closer):
            for label in self._escalations(
                self.labels.get(role, role), self.opener, self.closer, self.separator
            ):
                if self._read_back(
                    formatted := self._frame(label, content), [(role, text)]
                ):
                    return formatted
        return formatted

    def _escalations(self, content: str, *delimiters: str) -> Iterator[str]:
        yield content
        yield re.sub(
            f"(?={_regex_alternation(self.escape, *delimiters)})",
            lambda _: self.escape,
            content,
        )
        yield "".join(self.escape + character for character in content)

    def _tokens(self, *delimiters: str) -> re.Pattern:
        return re.compile(
            f"{re.escape(self.escape)}(.)|{_regex_alternation(*delimiters)}", re.DOTALL
        )

    @cached_property
    def _text_tokens(self) -> re.Pattern:
        return self._tokens(self.opener, self.closer)

    @cached_property
    def _label_tokens(self) -> re.Pattern:
        return self._tokens(self.opener, self.closer, self.separator)

    @cached_property
    def _roles(self) -> dict[str, str]:
        return {label: role for role, label in self.labels.items()}


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    segment_turns: int = 1024,
) -> DataFrame:
    """Format ``conv_id, turn, role, text`` rows into ``conv_id, block, piece, formatted, loss_spans`` segments.

    Loss spans cover the trained role's text, in code points. A typical conversation produces one row. Longer ones are
    partitioned into blocks of ``segment_turns`` turn numbers to spread them across tasks, and each block is split into
    pieces of at most that many rows. For the full text, concatenate the rows ordered by block (nulls last) and piece.

    A null role or text is treated as empty. Null turns sort last, ties are broken by role and text, and duplicate rows
    are preserved. Rows with a null ``conv_id`` form one conversation. Text is never truncated, extra columns are
    ignored, and empty input produces no rows.
    """

    def render_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for (conv_id, block), rows in groupby(_rows(batches), itemgetter(0, 1)):
            for piece, chunk in enumerate(
                _chunks((row[2:] for row in rows), segment_turns)
            ):
                formatted, parsed_turns = template.render(chunk)
                spans = [
                    (turn.start, turn.stop)
                    for turn in parsed_turns
                    if turn.role == template.trained_role
                ]
                yield conv_id, block, piece, formatted, spans

    ship_package(turns_df.sparkSession)
    return (
        turns_df.select(
            col("conv_id").cast("long"),
            expr(f"turn div {segment_turns}").alias("block"),
            texts.sanitize_text("role").alias("role"),
            texts.sanitize_text("text").alias("text"),
            "turn",
        )
        .repartition("conv_id", "block")
        .sortWithinPartitions("conv_id", "block", "turn", "role", "text")
        .drop("turn")
        .mapInArrow(
            lambda batches: _to_record_batches(
                render_segments(batches), _SEGMENT_SCHEMA
            ),
            from_arrow_schema(_SEGMENT_SCHEMA),
        )
    )


def audit_conversations(
    segments_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted conversations and compute counts and digests for reconciliation with the source.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline. ``loss_chars`` and ``loss_sha256``
    cover the unescaped text within the loss spans. Hashing is sequential, so all segments of a conversation are
    streamed through a single task, one at a time.
    """

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, rows in groupby(_rows(batches), itemgetter(0)):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = loss_chars = formatted_chars = 0
            for _, formatted, spans in rows:
                turns = template.parse(formatted)
                loss_text = "".join(
                    template.unescape(formatted[span["start"] : span["stop"]])
                    for span in spans
                )
                turns_hash.update(
                    "".join(f"{turn.role}\n{turn.text}\n" for turn in turns).encode()
                )
                loss_hash.update(loss_text.encode())
                n_turns += len(turns)
                loss_chars += len(loss_text)
                formatted_chars += len(formatted)
            yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars

    ship_package(segments_df.sparkSession)
    return (
        segments_df.repartition("conv_id")
        .sortWithinPartitions("conv_id", asc_nulls_last("block"), "piece")
        .select("conv_id", "formatted", "loss_spans")
        .mapInArrow(
            lambda batches: _to_record_batches(audit_partition(batches), _AUDIT_SCHEMA),
            from_arrow_schema(_AUDIT_SCHEMA),
        )
    )


def _regex_alternation(*literals: str) -> str:
    return "|".join(map(re.escape, literals))


def _consume_literal(formatted: str, position: int, expected: str) -> int:
    if not formatted.startswith(expected, position):
        raise ValueError(f"Expected {expected!r} at {position}")
    return position + len(expected)


def _find_unescaped_token(pattern: re.Pattern, formatted: str, position: int) -> int:
    """Return the offset of the next unescaped delimiter, or the length of the string if there is none."""
    return next(
        (
            token.start()
            for token in pattern.finditer(formatted, position)
            if not token[1]
        ),
        len(formatted),
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _chunks(rows: Iterator[tuple], size: int) -> Iterable[list[tuple]]:
    return iter(lambda: list(islice(rows, size)), [])


def _to_record_batches(
    rows: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for chunk in _chunks(rows, _ROWS_PER_BATCH):
        yield pa.record_batch(list(zip(*chunk)), schema=schema)
