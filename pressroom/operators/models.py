"""Model calls as distributed batch inference, with deterministic offline stand-ins.

A model is a batch function from a pandas Series of request texts to a
Series of reply texts (or, for embeddings, of vectors). It runs inside
``mapInPandas``, so requests travel to Python workers in Arrow batches and
every partition calls the model independently; production code passes a
function that calls the hosted model, tests and offline replays use the
stand-ins below. Replies come back in the llm_responses layout, so the
validation code treats recorded and fresh replies alike.

The stand-ins honour each reply contract but do not reproduce a language
model's judgement.
"""

from __future__ import annotations

import json
import re
import unicodedata
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressroom.config import CATEGORIES, Settings
from pressroom.functions.editorial import BRAZIL_LINK, STRESS
from pressroom.functions.times import ts

TextModel = Callable[[pd.Series], pd.Series]

REPLY_SCHEMA = "news_id string, stage string, model string, attempt int, response string"


def run_text_model(requests: DataFrame, model: TextModel, stage: str, model_name: str,
                   settings: Settings) -> DataFrame:
    """Replies of ``model`` to (news_id, request_text) rows, in the llm_responses layout."""

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            replies = model(batch["request_text"].fillna(""))
            yield pd.DataFrame(
                {
                    "news_id": batch["news_id"],
                    "stage": stage,
                    "model": model_name,
                    "attempt": 1,
                    "response": replies.astype(object).values,
                }
            )

    out = requests.select("news_id", "request_text").mapInPandas(call, REPLY_SCHEMA)
    return out.select(
        F.xxhash64("news_id", "stage", "model").alias("response_id"),
        "news_id",
        "stage",
        "model",
        "attempt",
        ts(settings.as_of).alias("received_at"),
        "response",
    )


# ------------------------------------------------------------------ stand-ins


def _fold(text: str) -> str:
    decomposed = unicodedata.normalize("NFD", text.lower())
    return "".join(c for c in decomposed if not unicodedata.combining(c))


# Keyword cues per category (accent-free, lower case), in priority order.
CATEGORY_CUES = {
    "insolvencia": r"recuperacao (judicial|extrajudicial)|falencia|liquidacao|default|intervencao",
    "reestruturacao": r"reestrutur|renegoci|alonga|waiver|plano de recuperacao|credores aprovam",
    "desinvestimento": r"\bvende\b|venda de|se desfaz|desinvest|aliena",
    "ma": r"adquire|aquisicao|\bcompra\b|fusao|controle d[ao]",
    "emissao": r"debentures|emissao|\bbonds?\b|\bnotes\b|\bcri\b|\bcra\b",
    "captacao": r"aporte|\bipo\b|follow-on|rodada|levanta|oferta de acoes|aumento de capital",
    "governanca": r"mudanca de controle|\bopa\b|fechamento de capital|cisao|spin-?off|acordo de acionistas",
    "liquidez": r"linha de credito|reforca caixa|liquidez|saca linha",
}

# Cues of texts that are not a concrete corporate event.
REJECT_CUES = (
    r"^titulo: (opiniao|analise|entrevista)|agenda de empresas|destaques|radar do"
    r"|nomeia|novo (ceo|presidente|diretor)|recomendacao|preco-alvo|eleva .* para compra"
    r"|rebaixa|lanca novo produto|resultado trimestral|lucro (sobe|cai)"
    r"|\bquer\b|planeja|estuda|dizem fontes|filme|cinema|novela|futebol"
)


def _categories(folded: str) -> list[str]:
    """Categories of the text, first choice first; distress outranks a sale or a capital increase."""
    found = [c for c, cue in CATEGORY_CUES.items() if re.search(cue, folded)]
    if found and found[0] != "insolvencia" and re.search(STRESS, folded):
        found = ["reestruturacao", *(c for c in found if c != "reestruturacao")]
    return found


def _out_of_scope(folded: str) -> bool:
    """No concrete event, or one that states no link with Brazil."""
    return re.search(REJECT_CUES, folded) is not None or re.search(BRAZIL_LINK, folded) is None


def keyword_classifier(texts: pd.Series) -> pd.Series:
    """Stand-in first-pass triage: category cues and rejection cues."""

    def one(text: str) -> str:
        folded = _fold(text)
        cats = _categories(folded)
        if cats and not _out_of_scope(folded):
            reply = {"relevante": True, "categoria": cats[0], "justificativa": "evento concreto"}
        else:
            reason = "sem evento corporativo concreto" if not cats else "fora do escopo editorial"
            reply = {"relevante": False, "categoria": None, "justificativa": reason}
        return json.dumps(reply, ensure_ascii=False)

    return texts.map(one)


_AMOUNT = re.compile(r"(?:r\$|us\$)\s*([\d.,]+)\s*(bilh|milh|mil\b)?")


def _materiality(folded: str) -> int:
    m = _AMOUNT.search(folded)
    if not m:
        return 25
    try:
        value = float(m.group(1).replace(".", "").replace(",", "."))
    except ValueError:
        return 25
    scale = {"bilh": 1e9, "milh": 1e6, "mil": 1e3}.get((m.group(2) or "").strip(), 1.0)
    amount = value * scale
    if amount >= 1e9:
        return 90
    if amount >= 1e8:
        return 70
    if amount >= 1e7:
        return 45
    return 20


_CORE_BY_CATEGORY = dict(zip(CATEGORIES, (95, 88, 75, 70, 50, 45, 55, 35)))


def rule_verifier(texts: pd.Series) -> pd.Series:
    """Stand-in verification: core score by category, materiality by the amount named."""

    def one(text: str) -> str:
        folded = _fold(text)
        suggested = re.search(r"categoria sugerida pela primeira analise: (\w+)", folded)
        cats = _categories(folded.split("categoria sugerida")[0])
        category = cats[0] if cats else (suggested.group(1) if suggested else "liquidez")
        confirmed = bool(cats) and not _out_of_scope(folded)
        core = _CORE_BY_CATEGORY.get(category, 30) if confirmed else 0
        material = _materiality(folded) if confirmed else 0
        reply = {
            "relevante_confirmado": confirmed,
            "categoria_correta": category,
            "score_core": core,
            "score_materialidade": material,
            "observacao": "ok" if confirmed else "nao confirmada",
        }
        return json.dumps(reply, ensure_ascii=False)

    return texts.map(one)


def _content_words(text: str) -> set[str]:
    return {w for w in re.findall(r"[a-z0-9]+", _fold(text)) if len(w) > 3}


def overlap_adjudicator(texts: pd.Series, threshold: float = 0.5) -> pd.Series:
    """Stand-in same-event verdict: word overlap of the two headlines."""

    def one(text: str) -> str:
        titles = re.findall(r"TÍTULO: (.*)", text)
        a = _content_words(titles[0]) if titles else set()
        b = _content_words(titles[1]) if len(titles) > 1 else set()
        union = a | b
        same = bool(union) and len(a & b) / len(union) >= threshold
        return json.dumps({"mesmo_evento": same})

    return texts.map(one)


def _lead(body: str, least: int, most: int) -> str:
    """The leading sentences within ``most`` characters; cut at a word end if they stay under ``least``."""
    if len(body) <= most:
        return body
    head = body[: most + 1]
    end = max((m.end() for m in re.finditer(r"[.!?](?= )", head)), default=0)
    if end < least:
        end = head.rfind(" ")
    return body[: end if end >= least else most]


def lead_summarizer(texts: pd.Series, min_chars: int = 1000, max_chars: int = 1500) -> pd.Series:
    """Stand-in editorial summary: the beginning of the body, category kept.

    A body shorter than ``min_chars`` is the summary as it stands, since nothing may be made up.
    """

    def one(text: str) -> str:
        category = re.search(r"CATEGORIA: (\w*)", text)
        body = text.split("TEXTO: ", 1)[1] if "TEXTO: " in text else text
        summary = _lead(" ".join(body.split()), min_chars, max_chars)
        reply = {"resumo": summary, "categoria": category.group(1) if category else ""}
        return json.dumps(reply, ensure_ascii=False)

    return texts.map(one)


def hashing_embedder(dim: int) -> Callable[[pd.Series], pd.Series]:
    """Stand-in embedding: signed feature hashing of words and word pairs, unit length."""

    def embed(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            words = re.findall(r"[a-z0-9]+", _fold(text or ""))
            feats = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
            vec = np.zeros(dim, dtype=np.float64)
            for f in feats:
                h = zlib.crc32(f.encode("utf-8"))
                vec[h % dim] += 1.0 if (h >> 16) & 1 else -1.0
            norm = np.linalg.norm(vec)
            out.append((vec / norm if norm > 0 else vec).astype(np.float32).tolist())
        return pd.Series(out, index=texts.index, dtype=object)

    return embed


def run_embedder(inputs: DataFrame, embed: Callable[[pd.Series], pd.Series],
                 settings: Settings) -> DataFrame:
    """One vector per (news_id, input_text) row, in the item_embeddings layout."""

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(
                {"news_id": batch["news_id"], "embedding": embed(batch["input_text"].fillna("")).values}
            )

    out = inputs.select("news_id", "input_text").mapInPandas(
        call, "news_id string, embedding array<float>"
    )
    return out.withColumn("embedded_at", ts(settings.as_of))
