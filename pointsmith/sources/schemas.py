"""Schema definitions for the source tables and feeds."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame


class Field(NamedTuple):
    """A column definition: its source name, data type and the alias used by jobs."""

    name: str
    type: str
    alias: str


@dataclass(frozen=True)
class Table:
    """A source table definition. The first field is the primary key."""

    name: str
    fields: tuple[Field, ...]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    def to_job_names(self, df: DataFrame) -> DataFrame:
        """Select the source columns and rename them to the aliases used by jobs."""
        return df.selectExpr(
            *(f"{field.name} AS {field.alias}" for field in self.fields)
        )

    def to_source_names(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        """Reverse :meth:`to_job_names`, passing ``extra_cols`` through unchanged."""
        rename_exprs = (f"{field.alias} AS {field.name}" for field in self.fields)
        return df.selectExpr(*rename_exprs, *extra_cols)


TRANSACTIONS = Table(
    "transacoes",
    (
        Field("idtransacao", "bigint", "transaction_id"),
        Field("idcliente", "bigint", "customer_id"),
        Field("qtdepontos", "bigint", "points"),
        Field("dtcriacao", "string", "created_text"),
        Field("descsistemaorigem", "string", "source_system"),
    ),
)

LINES = Table(
    "transacao_produto",
    (
        Field("idtransacaoproduto", "bigint", "line_id"),
        Field("idtransacao", "bigint", "transaction_id"),
        Field("idproduto", "string", "product_id"),
        Field("qtdeproduto", "bigint", "quantity"),
        Field("vlproduto", "double", "unit_value"),
    ),
)

CUSTOMERS = Table(
    "clientes",
    (
        Field("idcliente", "bigint", "customer_id"),
        Field("qtdepontos", "bigint", "stored_points"),
        Field("dtcriacao", "string", "created_text"),
        Field("dtatualizacao", "string", "updated_text"),
        Field("fltwitch", "int", "fl_twitch"),
        Field("flyoutube", "int", "fl_youtube"),
        Field("flemail", "int", "fl_email"),
        Field("flbluesky", "int", "fl_bluesky"),
        Field("flinstagram", "int", "fl_instagram"),
    ),
)

PRODUCTS = Table(
    "produtos",
    (
        Field("idproduto", "string", "product_id"),
        Field("descnomeproduto", "string", "product_name"),
        Field("descdescricaoproduto", "string", "description"),
        Field("desccategoriaproduto", "string", "category"),
    ),
)

# CDC feed of transaction inserts, updates and deletes, each with the full new row and all its lines.
TRANSACTION_CHANGES = Table(
    "transacoes_delta",
    (
        Field("idmudanca", "bigint", "change_id"),
        Field("operacao", "string", "operation"),
        Field("dtregistro", "timestamp_ntz", "logged_at"),
        *TRANSACTIONS.fields,
        Field(
            "linhas",
            "array<struct<idproduto: string, qtdeproduto: bigint, vlproduto: double>>",
            "lines",
        ),
    ),
)
INSERT = "I"
DELETE = "D"

# Customer records redelivered after the snapshot.
CUSTOMER_DELIVERIES = Table(
    "clientes_delta", (Field("idenvio", "bigint", "delivery_id"), *CUSTOMERS.fields)
)

# Raw lines of transaction batch files awaiting ingestion.
TRANSACTION_FILES = Table(
    "transacoes_csv",
    (
        Field("idlinha", "bigint", "line_id"),
        Field("arquivo", "string", "file_name"),
        Field("texto", "string", "raw_text"),
    ),
)

# Win-back trial: the sampled lapsed customers, each with their randomly assigned bonus (if any),
# and their subsequent transactions.
TRIAL_DRAWS = Table(
    "campanha_retorno",
    (
        Field("idcliente", "bigint", "customer_id"),
        Field("rodada", "int", "wave"),
        Field("dtsorteio", "timestamp_ntz", "drawn_at"),
        Field("idproduto", "string", "product_id"),
    ),
)
TRIAL_TRANSACTIONS = Table("transacoes_campanha", TRANSACTIONS.fields)

SNAPSHOT_TABLES = (TRANSACTIONS, CUSTOMERS, LINES, PRODUCTS)
FEEDS = (TRANSACTION_CHANGES, CUSTOMER_DELIVERIES, TRANSACTION_FILES)
