"""Normalises chat records in various JSON layouts to canonical turns using built-in functions only.

A record's schema fingerprint is a hash of its nested field paths. It selects a ``Layout``, which
declares where roles and texts are stored, so supporting another dataset needs no new parsing code.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from hashlib import md5
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattvane.functions.evaluation import with_columns_no_pushdown

_TURNS_SCHEMA = "array<struct<role: string, text: string>>"


@dataclass(frozen=True)
class FieldTurnSource:
    """A single turn with a fixed role, built from top-level fields joined by blank lines.

    The turn is omitted if all of its fields are null or missing.
    """

    role: str
    required: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()

    def turns(self, record: Column) -> Column:
        """Extract the turn from a parsed record as an array of zero or one elements."""
        texts = [_get_field(record, name) for name in (*self.required, *self.optional)]
        joined = F.concat_ws("\n\n", *(F.nullif(text, F.lit("")) for text in texts))
        turn = F.array(F.struct(F.lit(self.role), joined)).cast(_TURNS_SCHEMA)
        return F.when(F.coalesce(*texts).isNotNull(), turn).otherwise(
            F.array().cast(_TURNS_SCHEMA)
        )


@dataclass(frozen=True)
class ArrayTurnSource:
    """One turn per item of a top-level array. ``roles`` maps dataset roles to canonical ones.

    If ``part`` is set, an item's text is an array of objects whose ``part`` fields are concatenated.
    """

    array: str
    role: str
    text: str
    part: str | None = None
    roles: Mapping[str, str] = field(default_factory=dict)
    optional = ()

    @property
    def required(self) -> tuple[str, ...]:
        """The field paths a record must contain to match this source."""
        text_path = f"{self.array}[].{self.text}"
        part_paths = [f"{text_path}[].{self.part}"] if self.part else []
        return (self.array, f"{self.array}[].{self.role}", text_path, *part_paths)

    def turns(self, record: Column) -> Column:
        """Extract the array of turns from a parsed record."""
        return F.transform(_get_array_field(record, self.array), self._turn).cast(
            _TURNS_SCHEMA
        )

    def _turn(self, item: Column) -> Column:
        role = _get_field(item, self.role)
        text = _get_field(item, self.text)
        if self.part:
            parts = F.transform(
                _get_array_field(item, self.text),
                lambda part: _get_field(part, self.part),
            )
            text = F.coalesce(F.array_join(parts, ""), text)
        return F.struct(
            F.coalesce(F.try_element_at(_map_literal(self.roles), role), role), text
        )


@dataclass(frozen=True)
class Layout:
    """A chat record format, defined by an ordered sequence of turn sources."""

    name: str
    sources: tuple[FieldTurnSource | ArrayTurnSource, ...]

    def shapes(self) -> Iterator[frozenset[str]]:
        """Yield every set of field paths that matches this layout."""
        required = frozenset(
            path for source in self.sources for path in source.required
        )
        optional = [path for source in self.sources for path in source.optional]
        for size in range(len(optional) + 1):
            yield from map(required.union, combinations(optional, size))


_SYSTEM_TURN = FieldTurnSource("system", optional=("system",))


def _make_qa_layout(question: str, answer: str, *context: str) -> Layout:
    sources = (
        _SYSTEM_TURN,
        FieldTurnSource("user", (question,), context),
        FieldTurnSource("assistant", (answer,)),
    )
    return Layout(f"{question}_{answer}", sources)


LAYOUTS = (
    Layout("messages", (_SYSTEM_TURN, ArrayTurnSource("messages", "role", "content"))),
    Layout(
        "message_parts",
        (_SYSTEM_TURN, ArrayTurnSource("messages", "role", "content", part="text")),
    ),
    Layout(
        "speakers",
        (
            _SYSTEM_TURN,
            ArrayTurnSource(
                "conversations",
                "from",
                "value",
                roles={"human": "user", "gpt": "assistant"},
            ),
        ),
    ),
    _make_qa_layout("instruction", "output", "input"),
    _make_qa_layout("instruction", "response", "context"),
    _make_qa_layout("prompt", "completion"),
    _make_qa_layout("prompt", "response"),
    _make_qa_layout("question", "answer", "context"),
)


def detect_layouts(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Detect the layout of each JSON ``record`` and extract its turns.

    ``record_no`` is the record's position within the conversation ``conv_id``. Returns both ids
    with the ``fingerprint``, the ``layout`` name and the ``turns``. Only paths declared by a layout
    are fingerprinted, so metadata fields have no effect. Null, malformed and unrecognised records
    are kept, with null layout and turns. If several layouts match, the first takes precedence.
    Other columns are ignored.
    """
    layout_by_shape = {
        shape: layout.name for layout in reversed(layouts) for shape in layout.shapes()
    }
    layout_by_fingerprint = {
        _fingerprint(shape): name for shape, name in layout_by_shape.items()
    }
    record = F.col("record")
    df = records.select("conv_id", "record_no", "record")
    df = with_columns_no_pushdown(df, {"record": F.try_parse_json("record")})
    paths = [
        F.when(_has_path(record, path), path)
        for path in sorted(frozenset().union(*layout_by_shape))
    ]
    df = with_columns_no_pushdown(df, {"fingerprint": F.md5(F.concat_ws("\n", *paths))})
    df = df.withColumn(
        "layout", F.try_element_at(_map_literal(layout_by_fingerprint), "fingerprint")
    )
    turn_exprs = [
        F.when(
            F.col("layout") == layout.name,
            F.concat(*(s.turns(record) for s in layout.sources)),
        )
        for layout in layouts
    ]
    return df.withColumn("turns", F.coalesce(*turn_exprs)).drop("record")


def canonical_turns(records: DataFrame) -> DataFrame:
    """Explode ``turns`` into ``conv_id``, ``record_no``, ``turn`` index, ``role`` and ``text``."""
    turns = records.select(
        "conv_id", "record_no", F.posexplode("turns").alias("turn", "said")
    )
    return turns.select("conv_id", "record_no", "turn", "said.role", "said.text")


def _fingerprint(paths: frozenset[str]) -> str:
    return md5("\n".join(sorted(paths)).encode(), usedforsecurity=False).hexdigest()


def _has_path(value: Column, path: str) -> Column:
    """Check whether a path such as ``messages[].role`` exists, even if it holds a JSON null."""
    name, _, subpath = path.partition("[].")
    if subpath:
        return F.exists(
            _get_array_field(value, name), lambda item: _has_path(item, subpath)
        )
    return _get_field(value, name, "variant").isNotNull()


def _get_field(value: Column, name: str, data_type: str = "string") -> Column:
    return F.try_variant_get(value, f"$['{name}']", data_type)


def _get_array_field(value: Column, name: str) -> Column:
    return _get_field(value, name, "array<variant>")


def _map_literal(entries: Mapping[str, str]) -> Column:
    literals = map(F.lit, chain.from_iterable(entries.items()))
    return F.create_map(*literals).cast("map<string, string>")
