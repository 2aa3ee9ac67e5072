"""Settings shared by every job: thresholds, windows, vocabularies and the run clock.

One object holds every tunable value so that the in-batch dedup, the dedup
against published articles and the calibration reports never disagree.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import datetime, timedelta, timezone

UTC = timezone.utc

# The eight editorial categories, highest priority first (an event that fits
# several takes the first one listed).
CATEGORIES = (
    "insolvencia",
    "reestruturacao",
    "desinvestimento",
    "ma",
    "emissao",
    "captacao",
    "governanca",
    "liquidez",
)

# Authority given to a source that has no tier of its own.
UNKNOWN_TIER = 0.4

# Reply fields of each model stage and their JSON types. "string?" means a
# string or an explicit JSON null.
REPLY_FIELDS = {
    "triagem": (
        ("relevante", "boolean"),
        ("categoria", "string?"),
        ("justificativa", "string"),
    ),
    "verifica": (
        ("relevante_confirmado", "boolean"),
        ("categoria_correta", "string"),
        ("score_core", "integer"),
        ("score_materialidade", "integer"),
        ("observacao", "string"),
    ),
    "dedup": (("mesmo_evento", "boolean"),),
    "resumo": (("resumo", "string"), ("categoria", "string")),
}

# The field that carries each stage's decision.
REPLY_KEY_FIELD = {
    "triagem": "relevante",
    "verifica": "relevante_confirmado",
    "dedup": "mesmo_evento",
    "resumo": "resumo",
}

# Snapshot time of the bundled tables; production runs pass their own clock
# through the ``pressroom.as_of`` session setting or an explicit argument.
SNAPSHOT_AS_OF = datetime(2026, 3, 4, 10, 0, tzinfo=UTC)


@dataclass(frozen=True)
class Settings:
    """Every threshold and window of the curation jobs."""

    as_of: datetime = SNAPSHOT_AS_OF
    # dedup against published articles and inside the approved pool
    sim_high: float = 0.80
    sim_low: float = 0.62
    trgm_high: float = 0.55
    dedup_window_days: int = 5
    # calibration reports
    calibration_window_days: int = 7
    # publication
    min_score: float = 80.0
    top_k: int = 3
    core_weight: float = 0.6
    materiality_weight: float = 0.4
    fallback_score: float = 50.0
    edition_zone: str = "America/Sao_Paulo"
    edition_hour: int = 7
    # lifecycle and sitemap
    lifetime_days: int = 30
    base_url: str = "https://portal.example"
    sitemap_shard_size: int = 50_000
    # request shaping
    triage_text_chars: int = 4000
    embed_summary_chars: int = 700
    adjudication_chars: int = 600
    summary_body_chars: int = 10_000
    review_limit: int = 50
    slug_chars: int = 80
    # most rows in a tile of the pairwise similarity work
    tile_rows: int = 20_000
    categories: tuple[str, ...] = field(default=CATEGORIES)

    def days_before(self, days: int) -> datetime:
        return self.as_of - timedelta(days=days)

    def with_as_of(self, as_of: datetime) -> "Settings":
        return replace(self, as_of=as_of)

    @staticmethod
    def from_spark(spark, **overrides) -> "Settings":
        """Defaults, then ``pressroom.*`` session settings, then keyword overrides."""
        values = {}
        raw_as_of = spark.conf.get("pressroom.as_of", None)
        if raw_as_of:
            parsed = datetime.fromisoformat(raw_as_of.replace("Z", "+00:00"))
            values["as_of"] = parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)
        for name, kind in (
            ("sim_high", float),
            ("sim_low", float),
            ("trgm_high", float),
            ("dedup_window_days", int),
            ("min_score", float),
            ("top_k", int),
            ("tile_rows", int),
        ):
            raw = spark.conf.get(f"pressroom.{name}", None)
            if raw:
                values[name] = kind(raw)
        values.update(overrides)
        return Settings(**values)
