"""Role-based access control for the warehouse views.

Spark has no built-in privilege model. These rules determine which views a role receives and how logged requests
are evaluated; they must be enforced by the storage permissions on each role's folder.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffhouse.functions.parsing import parse_integer
from staffhouse.sources.catalog import Catalog
from staffhouse.warehouse.views import DIRECTOR, DIRECTORY, HR, MARTS, View

# Roles do not inherit grants, and no role may read the staging or warehouse tables.
GRANTS: dict[str, tuple[View, ...]] = {
    "funcionario": (DIRECTORY,),
    "rh": (HR, *MARTS),
    "diretor": (DIRECTOR, *MARTS),
}
ALLOWED = "allowed"


class AccessDenied(PermissionError):
    """Raised when a role is unknown or has no grant on the requested object."""


def granted_views(role: str) -> list[str]:
    """Return the qualified names of the views a role may read. Raises AccessDenied for an unknown role."""
    if role not in GRANTS:
        raise AccessDenied(f"Unknown role {role!r}; the roles are {', '.join(GRANTS)}.")
    return [view.name for view in GRANTS[role]]


def check_grants(role: str, names: Iterable[str]) -> None:
    """Raise AccessDenied if the role is unknown or is missing a grant for any of `names`."""
    if missing_grants := set(names) - set(granted_views(role)):
        raise AccessDenied(
            f"Role {role!r} may not read {', '.join(sorted(missing_grants))}."
        )


def read_as(catalog: Catalog | SparkSession, role: str, name: str) -> DataFrame:
    """Read a view by its qualified name, on behalf of a role."""
    check_grants(role, [name])
    return catalog.table(name)


def evaluate_access_requests(requests: DataFrame) -> DataFrame:
    """Normalize logged read requests and add a `decision` column based on the grants."""
    cleaned = {name: F.lower(F.trim(name)) for name in ("role_name", "object_name")}
    return requests.withColumns(
        {**cleaned, "emp_id": parse_integer("emp_id")}
    ).withColumn("decision", _access_decision())


def _access_decision() -> Column:
    when_clauses = []
    for role in GRANTS:
        names = ", ".join(f"'{name}'" for name in granted_views(role))
        when_clauses.append(
            f"WHEN '{role}' THEN if(object_name IN ({names}), '{ALLOWED}', 'not_granted')"
        )
    return F.expr(f"CASE role_name {' '.join(when_clauses)} ELSE 'unknown_role' END")
