"""Portuguese profile column names used by existing downstream consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Column names for the default profile.
DEFAULT_COLUMN_NAMES = {
    "customer_id": "idCliente",
    "tx_life": "Qt_de_Transações_Vida",
    "tx_d56": "Qt_de_Transações56",
    "tx_d28": "Qt_de_Transações28",
    "tx_d14": "Qt_de_Transações14",
    "tx_d7": "Qt_de_Transações07",
    "days_since_last": "Dias_Ultima_Interação",
    "points_balance": "Saldo_Pontos",
    "points_in_life": "Qt_de_Pontos_Positivos_Vida",
    "points_in_d56": "Qt_de_Pontos_Positivos_Via56",
    "points_in_d28": "Qt_de_Pontos_Positivos_Via28",
    "points_in_d14": "Qt_de_Pontos_Positivos_Via14",
    "points_in_d7": "Qt_de_Pontos_Positivos_Via7",
    "points_out_life": "Qt_de_Pontos_Negativos_Vida",
    "points_out_d56": "Qt_de_Pontos_Negativos_Via56",
    "points_out_d28": "Qt_de_Pontos_Negativos_Via28",
    "points_out_d14": "Qt_de_Pontos_Negativos_Via14",
    "points_out_d7": "Qt_de_Pontos_Negativos_Via7",
    "tenure_days": "Idade_Base",
    "top_product_life": "Produto_Vida",
    "top_product_d56": "Produto_Vida56",
    "top_product_d28": "Produto_Vida28",
    "top_product_d14": "Produto_Vida14",
    "top_product_d7": "Produto_Vida07",
    "top_weekday_d28": "Dt_Dia",
    "top_period_d28": "Periodo_28",
    "engagement_d28_life": "Engajamento_28_Vida",
}

# Column names for the profile with categories.
CATEGORY_COLUMN_NAMES = {
    "customer_id": "IdCliente",
    "tx_life": "Qt_Transações_Vida",
    "tx_d56": "Qt_Transações_D56",
    "tx_d28": "Qt_Transações_D28",
    "tx_d14": "Qt_Transações_D14",
    "tx_d7": "Qt_Transações_D7",
    "days_since_last": "Dias_Ultima_Interação",
    "points_balance": "Saldo_Pontos",
    "points_in_life": "Pontos_Positivos_Vida",
    "points_in_d56": "Pontos_Positivos_D56",
    "points_in_d28": "Pontos_Positivos_D28",
    "points_in_d14": "Pontos_Positivos_D14",
    "points_in_d7": "Pontos_Positivos_D7",
    "points_out_life": "Pontos_Negativos_Vida",
    "points_out_d56": "Pontos_Negativos_D56",
    "points_out_d28": "Pontos_Negativos_D28",
    "points_out_d14": "Pontos_Negativos_D14",
    "points_out_d7": "Pontos_Negativos_D7",
    "tenure_days": "Idade_Base",
    "top_product_life": "Produto_Vida",
    "top_category_life": "Categoria_Produto_Vida",
    "top_product_d56": "Produto_D56",
    "top_category_d56": "Categoria_Produto_D56",
    "top_product_d28": "Produto_D28",
    "top_category_d28": "Categoria_Produto_D28",
    "top_product_d14": "Produto_D14",
    "top_category_d14": "Categoria_Produto_D14",
    "top_product_d7": "Produto_D7",
    "top_category_d7": "Categoria_Produto_D7",
    "top_weekday_d28": "Dia_Semana_Mais_Ativo_D28",
    "top_period_d28": "Periodo_Mais_Ativo_D28",
    "engagement_d28_life": "Engajamento_D28_Vida",
}


def with_source_names(profile: DataFrame) -> DataFrame:
    """Rename the profile's columns using the Portuguese mapping for its variant."""
    has_categories = "top_category_life" in profile.columns
    return profile.withColumnsRenamed(
        CATEGORY_COLUMN_NAMES if has_categories else DEFAULT_COLUMN_NAMES
    )
