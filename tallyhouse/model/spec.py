"""Classes for declaring a data model, which drives loading, staging and data quality checks."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

RAW_PREFIX = "raw_"
STAGING_PREFIX = "stg_"


@dataclass(frozen=True)
class Field:
    """A column definition. ``max_length`` limits text, and staging upper-cases it if ``is_code``."""

    name: str
    data_type: DataType
    max_length: int | None = None
    is_code: bool = False

    @property
    def is_text(self) -> bool:
        return isinstance(self.data_type, StringType)


LINEAGE_FIELDS = (
    Field("run_id", StringType()),
    Field("ingestion_timestamp", TimestampNTZType()),
    Field("source_file_name", StringType()),
)


@dataclass(frozen=True)
class DateSheet:
    """Marks an entity that arrives with one column per date and is unpivoted to one row per date.

    The source column's name is stored in ``date_column`` and its value in ``value_column``.
    """

    date_column: str
    value_column: str


@dataclass(frozen=True)
class Entity:
    """A source table that is delivered as ``<name>.csv``.

    ``key`` is checked after a load but never enforced. ``identity`` names a surrogate key that is
    generated during the load and is absent from source files.
    """

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    identity: str | None = None
    sheet: DateSheet | None = None
    is_staged: bool = True

    def __post_init__(self):
        referenced_columns = [*self.key, *([self.identity] if self.identity else [])]
        if self.sheet:
            referenced_columns += [self.sheet.date_column, self.sheet.value_column]
        for name in referenced_columns:
            self.field(name)

    def field(self, name: str) -> Field:
        for field in self.fields:
            if field.name == name:
                return field
        raise ValueError(f"Entity {self.name!r} has no field {name!r}.")

    @property
    def raw_table(self) -> str:
        return RAW_PREFIX + self.name

    @property
    def staging_view(self) -> str:
        return STAGING_PREFIX + self.name

    @property
    def file_name(self) -> str:
        """The name of the entity's source file, in lower case."""
        return f"{self.name}.csv".lower()

    @property
    def columns(self) -> list[str]:
        """The business columns, in table order."""
        return [field.name for field in self.fields]

    @property
    def loaded_columns(self) -> list[str]:
        """The business columns loaded from a source file: all except the identity column."""
        return [name for name in self.columns if name != self.identity]

    @property
    def delivered_fields(self) -> tuple[Field, ...]:
        """The fields that may appear in a source file's header."""
        derived = {self.identity}
        if self.sheet:
            derived |= {self.sheet.date_column, self.sheet.value_column}
        return tuple(field for field in self.fields if field.name not in derived)

    @property
    def schema(self) -> StructType:
        """The schema of the business columns."""
        return _build_schema(self.fields)

    @property
    def raw_schema(self) -> StructType:
        """The schema of the business columns followed by the lineage columns."""
        return _build_schema(self.fields + LINEAGE_FIELDS)


@dataclass(frozen=True)
class Check:
    """Requires every non-null value of ``child.column`` to exist in the ``parent`` entity.

    ``parent_column`` defaults to ``column``. ``parent_scope`` filters the parent to rows that
    match all of the given (column, value) pairs.
    """

    name: str
    child: str
    column: str
    parent: str
    parent_column: str | None = None
    parent_scope: tuple[tuple[str, object], ...] = ()

    @property
    def parent_key(self) -> str:
        return self.parent_column or self.column


class ForeignKey(Check):
    """A check that counts orphaned child rows, whose value is missing from the parent."""


class Coverage(Check):
    """A check on a low-cardinality code column that counts and lists distinct missing values."""


@dataclass(frozen=True)
class Rule:
    """A row-level rule, violated by staged ``entity`` rows matching the SQL in ``broken_if``."""

    name: str
    entity: str
    broken_if: str


@dataclass(frozen=True)
class Model:
    """A registry of entities, their referential integrity checks and their row-level rules."""

    entities: tuple[Entity, ...]
    checks: tuple[Check, ...] = ()
    rules: tuple[Rule, ...] = ()

    def __post_init__(self):
        if len({entity.file_name for entity in self.entities}) != len(self.entities):
            raise ValueError("Entity names must differ, ignoring case.")
        for check in self.checks:
            self.entity(check.child).field(check.column)
            self.entity(check.parent).field(check.parent_key)
        for rule in self.rules:
            self.entity(rule.entity)

    def entity(self, name: str) -> Entity:
        for entity in self.entities:
            if entity.name == name:
                return entity
        raise ValueError(f"The model has no entity {name!r}.")

    @property
    def staged_entities(self) -> list[Entity]:
        return [entity for entity in self.entities if entity.is_staged]

    @property
    def view_keys(self) -> dict[str, tuple[str, ...]]:
        """The key columns of each staging view that has a key."""
        return {
            entity.staging_view: entity.key
            for entity in self.staged_entities
            if entity.key
        }

    def extend(
        self,
        entities: tuple[Entity, ...] = (),
        checks: tuple[Check, ...] = (),
        rules: tuple[Rule, ...] = (),
    ) -> "Model":
        """Return a copy of this model with additional entities, checks and rules."""
        return Model(
            (*self.entities, *entities), (*self.checks, *checks), (*self.rules, *rules)
        )

    def only(self, *names: str) -> "Model":
        """Return a model of the named entities and the checks and rules that use only them."""
        checks = tuple(c for c in self.checks if c.child in names and c.parent in names)
        rules = tuple(rule for rule in self.rules if rule.entity in names)
        return Model(tuple(self.entity(name) for name in names), checks, rules)


def _build_schema(fields: tuple[Field, ...]) -> StructType:
    return StructType([StructField(field.name, field.data_type) for field in fields])
