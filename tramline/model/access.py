"""Role-based row-level filtering for players.

The policy is applied at read time. It is not a security boundary against users with direct
access to the table's files.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

RowPolicy = Mapping[str, str]

# Maps each restricted role to its row filter on the clean players table.
PLAYER_POLICY: RowPolicy = {"USA_PLAYERS_VIEWERS": "country = 'USA'"}


def get_row_filter(role: str | None, policy: RowPolicy = PLAYER_POLICY) -> str:
    """Return the SQL predicate for `role`. Roles not listed in the policy are unrestricted."""
    return f"({policy.get(role, 'true')})"


def apply_row_policy(
    df: DataFrame, role: str | None, policy: RowPolicy = PLAYER_POLICY
) -> DataFrame:
    """Filter `df` to the rows visible to `role`."""
    return df.where(get_row_filter(role, policy))
