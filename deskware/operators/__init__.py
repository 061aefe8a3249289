"""Table-level operators shared by the warehouse jobs."""
from deskware.operators.components import connected_components
from deskware.operators.joins import dealt_for, unique_lookup
from deskware.operators.keys import assign_keys, dense_rank

__all__ = [
    "assign_keys",
    "dealt_for",
    "connected_components",
    "dense_rank",
    "unique_lookup",
]
