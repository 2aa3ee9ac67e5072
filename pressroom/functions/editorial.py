"""Words that prove what the editorial rules ask for: a stated link with Brazil, or financial stress.

The patterns read lower-case text without accents. They use only what Spark's
and Python's regular expressions have in common, so that reports and model
stand-ins judge alike.
"""

from __future__ import annotations

# Companies that a Brazilian reader needs no introduction to.
_COMPANIES = "ambev|braskem|bradesco|embraer|eletrobras|gps|itau|petrobras|simpar"

_STATES = (
    "acre|alagoas|amapa|amazonas|amazonia|bahia|ceara|distrito federal|espirito santo|goias|maranhao|mato grosso|"
    "minas gerais|para(?:iba|na)|pernambuco|piaui|rio de janeiro|rio grande do (?:norte|sul)|rondonia|roraima|"
    "santa catarina|sao paulo|sergipe|tocantins"
)
_INSTITUTIONS = "anatel|aneel|b3|banco central|bndes|cade|cvm|ibovespa|receita federal|stf|stj"

# The country, its currency, states, institutions and best-known companies.
BRAZIL_LINK = rf"\bbra[sz]il[a-z]*|\br\$ ?[0-9]|\b(?:{_STATES}|{_INSTITUTIONS}|{_COMPANIES})\b"

# A company in distress, which makes any deal a restructuring.
STRESS = (
    r"pag(?:ar|amento de|amento aos) (?:os )?credores|quitar dividas? (?:vencid|em atraso)[a-z]*|estresse financeiro"
    r"|dificuldades? financeiras?|dividas? (?:vencid|em atraso)[a-z]*|calote|inadimplen[a-z]*|default iminente"
)

# Categories that financial stress allows.
STRESS_CATEGORIES = ("insolvencia", "reestruturacao")
