"""Plain-Python statements of the curation rules, used as brute-force references."""

from __future__ import annotations

import json
import math
import re
import unicodedata

CATEGORIES = ("insolvencia", "reestruturacao", "desinvestimento", "ma", "emissao", "captacao",
              "governanca", "liquidez")
WORD = re.compile(r"[^\W_]+")


def trigrams(text: str | None) -> set[str]:
    out = set()
    for word in WORD.findall((text or "").lower()):
        padded = f"  {word} "
        out.update(padded[i:i + 3] for i in range(len(padded) - 2))
    return out


def trigram_sim(a: str | None, b: str | None) -> float:
    ta, tb = trigrams(a), trigrams(b)
    union = ta | tb
    return len(ta & tb) / len(union) if union else 0.0


def cosine(a, b) -> float | None:
    if a is None or b is None or len(a) != len(b):
        return None
    if any(x is None for x in a) or any(x is None for x in b):
        return None
    na = math.sqrt(sum(float(x) * float(x) for x in a))
    nb = math.sqrt(sum(float(x) * float(x) for x in b))
    if na == 0 or nb == 0:
        return None
    return sum(float(x) * float(y) for x, y in zip(a, b)) / (na * nb)


def unfence(text: str) -> str:
    t = text.strip()
    m = re.match(r"^```(?:json)?(.*)```$", t, re.S)
    return m.group(1) if m else t


TYPES = {"boolean": (bool,), "string": (str,), "integer": (int,)}


def parse_reply(text: str | None, fields: tuple[tuple[str, str], ...]):
    """(usable, values) under the stated JSON types; values are None when unusable."""
    if text is None:
        return False, {}
    try:
        obj = json.loads(unfence(text))
    except ValueError:
        return False, {}
    if not isinstance(obj, dict):
        return False, {}
    for name, kind in fields:
        if name not in obj:
            continue
        value = obj[name]
        if value is None and kind.endswith("?"):
            continue
        base = TYPES[kind.rstrip("?")]
        if isinstance(value, bool) and bool not in base:
            return False, {}
        if not isinstance(value, base):
            return False, {}
    return True, {name: obj.get(name) for name, _ in fields}


def latest(rows):
    """The reply in force per (news_id, stage) from dict rows."""
    best = {}
    for r in rows:
        key = (r["news_id"], r["stage"])
        rank = (r["attempt"], r["received_at"], r["response_id"])
        if key not in best or rank > best[key][0]:
            best[key] = (rank, r)
    return {k: v[1] for k, v in best.items()}


def fold(text: str) -> str:
    decomposed = unicodedata.normalize("NFD", text.lower())
    plain = "".join(c for c in decomposed if not unicodedata.combining(c))
    return " ".join(plain.split())


def has_term(text: str, terms) -> bool:
    folded = fold(text)
    for term in terms:
        t = fold(term)
        if not t:
            continue
        for m in re.finditer(re.escape(t), folded):
            before = folded[m.start() - 1] if m.start() > 0 else ""
            after = folded[m.end()] if m.end() < len(folded) else ""
            if not (before and (before.isalnum())) and not (after and after.isalnum()):
                return True
    return False
