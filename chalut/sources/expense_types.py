"""The expense-type seed table: code of each expense field and its label."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Expense field code and its display label, in declared order.
EXPENSE_TYPES = [
    ("mat", "Matériel"),
    ("glace", "Glace"),
    ("vivre", "Vivres"),
    ("appats", "Appâts"),
    ("divers", "Divers"),
    ("stockage", "Stockage"),
    ("carburant", "Carburant"),
    ("petit_mat", "Petit matériel"),
    ("lubrifiant", "Lubrifiant"),
    ("commerciaux", "Frais commerciaux"),
    ("exceptionnel", "Frais exceptionnels"),
    ("entretien_bateau", "Entretien du bateau"),
    ("entretien_moteur", "Entretien du moteur"),
]

SCHEMA = T.StructType([T.StructField("frais_id", T.StringType(), False),
                       T.StructField("libelle", T.StringType(), False)])


def expense_types(spark: SparkSession) -> DataFrame:
    """Thirteen rows (frais_id, libelle); a literal relation, safe to broadcast."""
    return spark.createDataFrame(EXPENSE_TYPES, SCHEMA)
