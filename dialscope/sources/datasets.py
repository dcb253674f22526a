"""Schemas and reader for the input tables, each stored as `<name>.parquet` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from dialscope.schema import CALL_SCHEMA, RAW_SCHEMA, to_ddl

# The string columns of a contact list, in file order.
MAILING_FIELDS = (
    "contrato",
    "cpf_cnpj",
    "telefone",
    "cep",
    "carteira",
    "valor_aberto",
    "parcelas",
    "dias_atraso",
    "protocolo",
    "vencimento",
    "data_recepcao",
    "atualizado_em",
    "observacao",
    "reservado",
)

SCHEMAS = {
    "cdr_calls": CALL_SCHEMA,
    "cdr_text": f"record_id bigint, file_name string, {RAW_SCHEMA}",
    "cdr_lines": "line_id bigint, file_name string, line_bytes binary",
    "cdr_files": "file_name string, arrived_at timestamp_ntz",
    "disposition_codes": "disp_c string, disposition_desc string, outcome_class string",
    "mailing_rows": to_ddl(
        {"row_id": "bigint", **dict.fromkeys(MAILING_FIELDS, "string")}
    ),
    "dial_history": (
        "dial_id bigint, callstartdt timestamp_ntz, answerdt timestamp_ntz, dialednum string, disp_c string, "
        "resourcegroupdesc string"
    ),
    "agent_shifts": (
        "shift_id bigint, agent_id bigint, resourcegroupdesc string, "
        "shift_start timestamp_ntz, shift_end timestamp_ntz"
    ),
}


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in `SCHEMAS` from a Parquet file or directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
