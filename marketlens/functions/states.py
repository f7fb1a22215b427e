"""The 27 two-letter state codes of the marketplace's country and their names."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# State code to state name, in code order.
STATE_NAMES = {
    "AC": "Acre",
    "AL": "Alagoas",
    "AM": "Amazonas",
    "AP": "Amapá",
    "BA": "Bahia",
    "CE": "Ceará",
    "DF": "Distrito Federal",
    "ES": "Espírito Santo",
    "GO": "Goiás",
    "MA": "Maranhão",
    "MG": "Minas Gerais",
    "MS": "Mato Grosso do Sul",
    "MT": "Mato Grosso",
    "PA": "Pará",
    "PB": "Paraíba",
    "PE": "Pernambuco",
    "PI": "Piauí",
    "PR": "Paraná",
    "RJ": "Rio de Janeiro",
    "RN": "Rio Grande do Norte",
    "RO": "Rondônia",
    "RR": "Roraima",
    "RS": "Rio Grande do Sul",
    "SC": "Santa Catarina",
    "SE": "Sergipe",
    "SP": "São Paulo",
    "TO": "Tocantins",
}


def _names_map() -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(STATE_NAMES.items())])


def expand_states(col: str | Column) -> Column:
    """The state name for an exact upper-case code; any other value, NULL included, unchanged.

    Case and spaces matter ('sp' and 'SP ' stay), so applying it twice equals applying it once.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.try_element_at(_names_map(), c), c)


def is_state_code(col: str | Column) -> Column:
    """True where the value is exactly one of the 27 codes (never NULL)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.isin(list(STATE_NAMES)), F.lit(False))
