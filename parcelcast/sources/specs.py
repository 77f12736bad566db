"""Named datasets read and written from declarative specs under an environment prefix.

A source spec ``{kind, name, path, format, options}`` of kind ``path`` is read
from ``<root>/<environment>/<path>``. A sink spec ``{name, path, format, mode,
options}`` writes table ``name`` to ``<root>/<environment>/<path>/<name>``.
Every spec is validated before any data is read or written, so a bad spec
never leaves a half-done run behind.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SOURCE_KINDS = ("path",)
SAVE_MODES = ("overwrite", "append", "ignore", "error", "errorifexists")


@dataclass(frozen=True)
class SourceSpec:
    name: str
    path: str
    format: str = "parquet"
    kind: str = "path"
    options: Mapping[str, object] = field(default_factory=dict)
    schema: StructType | str | None = None

    @classmethod
    def from_dict(cls, spec: Mapping[str, object]) -> "SourceSpec":
        return cls(
            name=str(spec["name"]),
            path=str(spec["path"]),
            format=str(spec.get("format", "parquet")),
            kind=str(spec.get("kind", "path")),
            options=dict(spec.get("options") or {}),
            schema=spec.get("schema"),
        )


@dataclass(frozen=True)
class SinkSpec:
    name: str
    path: str
    format: str = "parquet"
    mode: str = "overwrite"
    options: Mapping[str, object] = field(default_factory=dict)
    partition_by: tuple[str, ...] = ()

    @classmethod
    def from_dict(cls, spec: Mapping[str, object]) -> "SinkSpec":
        return cls(
            name=str(spec["name"]),
            path=str(spec["path"]),
            format=str(spec.get("format", "parquet")),
            mode=str(spec.get("mode", "overwrite")),
            options=dict(spec.get("options") or {}),
            partition_by=tuple(spec.get("partition_by") or ()),
        )


def _join(*parts: str) -> str:
    return "/".join(p.strip("/") if i else p.rstrip("/") for i, p in enumerate(parts) if p)


def _options(options: Mapping[str, object]) -> dict[str, str]:
    out = {}
    for k, v in options.items():
        out[k] = str(v).lower() if isinstance(v, bool) else str(v)
    return out


def source_path(root: str, environment: str, spec: SourceSpec) -> str:
    return _join(root, environment, spec.path)


def sink_path(root: str, environment: str, spec: SinkSpec) -> str:
    return _join(root, environment, spec.path, spec.name)


def _source_specs(specs: Iterable[SourceSpec | Mapping[str, object]]) -> list[SourceSpec]:
    parsed = [s if isinstance(s, SourceSpec) else SourceSpec.from_dict(s) for s in specs]
    names = set()
    for s in parsed:
        if s.kind not in SOURCE_KINDS:
            raise ValueError(f"source {s.name!r}: unknown kind {s.kind!r}; expected one of {SOURCE_KINDS}")
        if s.name in names:
            raise ValueError(f"two source specs are named {s.name!r}")
        names.add(s.name)
    return parsed


def read_sources(
    spark: SparkSession,
    root: str,
    environment: str,
    specs: Iterable[SourceSpec | Mapping[str, object]],
) -> dict[str, DataFrame]:
    """Load every spec of kind ``path`` from ``<root>/<environment>/<path>``.

    An unknown kind or a repeated name raises ``ValueError`` before anything is
    read. A spec may declare a schema, which skips type inference.
    """
    parsed = _source_specs(specs)
    out = {}
    for s in parsed:
        reader = spark.read.format(s.format).options(**_options(s.options))
        if s.schema is not None:
            reader = reader.schema(s.schema)
        out[s.name] = reader.load(source_path(root, environment, s))
    return out


def write_sinks(
    tables: Mapping[str, DataFrame],
    root: str,
    environment: str,
    specs: Iterable[SinkSpec | Mapping[str, object]],
) -> dict[str, str]:
    """Write each named table with its own format, save mode and writer options.

    Modes: ``overwrite`` replaces the target, ``append`` adds rows, ``ignore``
    leaves an existing target untouched, ``error`` fails when it exists. A spec
    naming no given table, or an unknown mode, raises before anything is
    written. Returns the path written for each name.
    """
    parsed = [s if isinstance(s, SinkSpec) else SinkSpec.from_dict(s) for s in specs]
    for s in parsed:
        if s.name not in tables:
            raise ValueError(f"sink spec names {s.name!r}, which is not among {sorted(tables)}")
        if s.mode not in SAVE_MODES:
            raise ValueError(f"sink {s.name!r}: unknown save mode {s.mode!r}")
    written = {}
    for s in parsed:
        path = sink_path(root, environment, s)
        writer = tables[s.name].write.format(s.format).mode(s.mode).options(**_options(s.options))
        if s.partition_by:
            writer = writer.partitionBy(*s.partition_by)
        writer.save(path)
        written[s.name] = path
    return written
