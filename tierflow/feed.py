"""Feed configuration, which holds all source-specific settings used by the jobs."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from tierflow.operators.validation import Rule, Severity

FILE_FORMATS = ("ndjson", "csv")
PAGINATION_KEYS = ("next", "next_url")

NO_CORRUPT_RECORD = Rule(
    "no_corrupt_record",
    Severity.ERROR,
    "_corrupt_record IS NOT NULL",
    "The line could be read with the source's schema.",
)


@dataclass(frozen=True)
class Feed:
    """Configuration for reading, cleaning, deduplicating and validating a source's records.

    Attributes:
        fields: Field names and SQL types in file order. ``ingested_at`` determines the latest
            version of a record.
        key: The business key; silver keeps one record per key and day.
        file_formats: ``ndjson``, ``csv`` or both; the file extension identifies the format.
        records_key: The API response field that contains the records.
        link_keys: Response fields that may hold the next-page link, in order of preference.
        row_hash: Whether to add ``_row_hash``, the SHA-256 of the business key, to silver.
        stripped: Fields to trim of leading and trailing spaces.
        empty_is_null: Whether a field that is empty after trimming becomes null.
        lowered: Fields to convert to lowercase.
        spellings: Per-field mappings from aliases to canonical values, applied after cleaning.
        times: Fields that contain ISO timestamps.
        event_time: The field that contains the event timestamp.
        restatement_days: Number of days during which a date's data may still be restated,
            including the date itself.
        bronze_rules: Rules applied to raw values before deduplication.
        silver_rules: Rules applied to cleaned values after deduplication.
        gold_rules: Rules applied to silver rows before they are loaded into gold.
    """

    name: str
    fields: Mapping[str, str]
    key: tuple[str, ...]
    file_formats: tuple[str, ...] = ("ndjson",)
    records_key: str = "results"
    link_keys: tuple[str, ...] = PAGINATION_KEYS
    row_hash: bool = False
    stripped: tuple[str, ...] = ()
    empty_is_null: bool = False
    lowered: tuple[str, ...] = ()
    spellings: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    times: tuple[str, ...] = ("ingested_at",)
    event_time: str = "ingested_at"
    restatement_days: int = 7
    bronze_rules: tuple[Rule, ...] = (NO_CORRUPT_RECORD,)
    silver_rules: tuple[Rule, ...] = ()
    gold_rules: tuple[Rule, ...] = ()

    def __post_init__(self):
        if not self.file_formats or not set(self.file_formats) <= set(FILE_FORMATS):
            raise ValueError(
                f"source {self.name!r} must choose its formats from {FILE_FORMATS}"
            )
        referenced_fields = {
            *self.key,
            *self.stripped,
            *self.lowered,
            *self.spellings,
            *self.times,
        }
        missing_fields = (referenced_fields | {self.event_time, "ingested_at"}) - set(
            self.fields
        )
        if missing_fields:
            raise ValueError(
                f"source {self.name!r} lacks the fields {sorted(missing_fields)}"
            )
        rule_names = [
            rule.name
            for rule in (*self.bronze_rules, *self.silver_rules, *self.gold_rules)
        ]
        if len(rule_names) != len(set(rule_names)):
            raise ValueError(f"source {self.name!r} uses a rule name twice")

    def in_format(self, file_format: str) -> "Feed":
        """Return a copy of this feed restricted to one file format."""
        return replace(self, file_formats=(file_format,))
