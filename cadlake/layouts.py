"""Column layouts of the registry files and the typed tables built from them.

The raw files are headerless, so columns bind by position; these lists give
every position a name.  They follow the published field order of the open
company registry.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Field order of the companies file (Empresas*.zip).
COMPANY_FIELDS = [
    "cnpj_basico",
    "razao_social",
    "natureza_juridica",
    "qualificacao_responsavel",
    "capital_social",
    "porte_empresa",
    "ente_federativo",
]

# Field order of the branches file (Estabelecimentos*.zip).
BRANCH_FIELDS = [
    "cnpj_basico",
    "cnpj_ordem",
    "cnpj_dv",
    "identificador_matriz_filial",
    "nome_fantasia",
    "situacao_cadastral",
    "data_situacao_cadastral",
    "motivo_situacao_cadastral",
    "nome_cidade_exterior",
    "pais",
    "data_abertura",
    "cnae_fiscal",
    "cnae_fiscal_secundaria",
    "tipo_logradouro",
    "logradouro",
    "numero",
    "complemento",
    "bairro",
    "cep",
    "uf",
    "cod_municipio",
    "ddd_1",
    "telefone_1",
    "ddd_2",
    "telefone_2",
    "ddd_fax",
    "fax",
    "correio_eletronico",
    "situacao_especial",
    "data_situacao_especial",
]

# Field order of every code table (Cnaes.zip, Municipios.zip, Naturezas.zip).
CODE_FIELDS = ["codigo", "descricao"]

LAYOUTS = {
    "empresas": COMPANY_FIELDS,
    "estabelecimentos": BRANCH_FIELDS,
    "cnaes": CODE_FIELDS,
    "municipios": CODE_FIELDS,
    "naturezas": CODE_FIELDS,
}

# Column naming the archive a bronze record came from.
SOURCE_COLUMN = "arquivo"


def text_schema(fields: list[str], with_source: bool = True) -> T.StructType:
    """All-text schema of a raw layout, optionally tagged with its archive."""
    names = list(fields) + ([SOURCE_COLUMN] if with_source else [])
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


MONEY = T.DecimalType(18, 2)
MONEY_TOTAL = T.DecimalType(28, 2)

GOLD_SCHEMA = T.StructType(
    [
        T.StructField("cnpj_basico", T.StringType()),
        T.StructField("razao_social", T.StringType()),
        T.StructField("capital_social", MONEY),
        T.StructField("data_abertura", T.DateType()),
        T.StructField("cnae_fiscal", T.IntegerType()),
        T.StructField("cod_municipio", T.IntegerType()),
    ]
)

ACCOUNT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("nome", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("senha_hash", T.StringType()),
        T.StructField("is_active", T.BooleanType()),
    ]
)

SIGNUP_SCHEMA = T.StructType(
    [
        T.StructField("pedido_id", T.LongType()),
        T.StructField("recebido_em", T.TimestampType()),
        T.StructField("canal", T.StringType()),
        T.StructField("nome", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("senha", T.StringType()),
    ]
)

ERASURE_SCHEMA = T.StructType(
    [
        T.StructField("pedido_id", T.LongType()),
        T.StructField("recebido_em", T.TimestampType()),
        T.StructField("email", T.StringType()),
    ]
)
