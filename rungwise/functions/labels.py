"""Map feed codes to labels. Unknown codes return null instead of raising an error."""

from collections.abc import Mapping

from rungwise.domain import LEAGUES, RACES
from rungwise.functions.syntax import is_in


def _lookup_label(value: str, labels: Mapping[str, str]) -> str:
    """Look up ``value`` in ``labels``, whose keys are SQL literals."""
    entries = ", ".join(f"{key}, '{label}'" for key, label in labels.items())
    return f"try_element_at(map({entries}), {value})"


def league_name(code: str) -> str:
    """Map an integer code from 0 to 6 to its league name."""
    return _lookup_label(
        code, {str(index): league for index, league in enumerate(LEAGUES)}
    )


def race_name(text: str) -> str:
    """Normalize a race code or case-insensitive full name to the canonical race name."""
    by_code = _lookup_label(
        text, {f"'{code}'": race for code, race in enumerate(RACES, 1)}
    )
    return f"if({is_in(f'upper({text})', RACES)}, upper({text}), {by_code})"


def team_race(uid: str) -> str:
    """Extract the race from a team uid, which ends in a dot followed by the race code."""
    return _lookup_label(
        f"substring({uid}, -2)",
        {f"'.{code}'": race for code, race in enumerate(RACES, 1)},
    )


def matchup(race: str, versus_race: str) -> str:
    """Build a matchup label such as ``PvT`` from two race names or initials."""
    return f"concat(substring({race}, 1, 1), 'v', substring({versus_race}, 1, 1))"


def strip_discriminator(name: str) -> str:
    """Strip the discriminator suffix, so ``Name#123`` becomes ``Name``."""
    return f"substring_index({name}, '#', 1)"


def extract_trailing_id(path: str) -> str:
    """Extract the numeric id at the end of a resource path, allowing one trailing slash."""
    return f"try_cast(regexp_extract({path}, r'([0-9]+)/?\\z', 1) AS INT)"
