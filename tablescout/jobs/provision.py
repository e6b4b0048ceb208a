"""Job that publishes the bank's five gold tables with table and column comments."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablescout.sources.catalog import (
    DocumentedTable,
    publish_tables,
    convert_ntz_to_timestamp,
)


class GoldTable(NamedTuple):
    """A gold table definition: source table name, table comment and (name, type, comment) column specs."""

    source: str
    comment: str
    columns: tuple[tuple[str, str, str], ...]


# Gold table definitions. Search queries are matched against the Azerbaijani comments.
GOLD_TABLES = {
    "customer": GoldTable(
        "bank_customer",
        "Müştəri referans cədvəli",
        (
            ("customer_id", "bigint", "Müştərinin unikal ID-si"),
            ("full_name", "string", "Ad və soyad"),
            ("birth_date", "date", "Doğum tarixi"),
            ("segment", "string", "Müştəri seqmenti (retail/SME/corporate)"),
            ("created_at", "timestamp", "Yaradılma tarixi"),
        ),
    ),
    "customer_loan": GoldTable(
        "customer_loan",
        "Müştərinin kreditləri haqqında məlumat",
        (
            ("loan_id", "bigint", "Kreditin unikal ID-si"),
            ("customer_id", "bigint", "Müştəri ID-si (customer.customer_id)"),
            ("contract_number", "string", "Kredit müqaviləsinin nömrəsi"),
            ("balance_amount", "decimal(18,2)", "Cari kredit qalığı"),
            ("currency", "string", "Valyuta (AZN/USD və s.)"),
            ("opened_date", "date", "Kreditin açıldığı tarix"),
            ("status", "string", "Status (active/closed/overdue)"),
        ),
    ),
    "payment": GoldTable(
        "payment",
        "Kredit ödənişləri",
        (
            ("payment_id", "bigint", "Ödənişin unikal ID-si"),
            ("loan_id", "bigint", "Aid olduğu kreditin ID-si"),
            ("payment_date", "date", "Ödəniş tarixi"),
            ("amount", "decimal(18,2)", "Ödəniş məbləği"),
            ("method", "string", "Metod (card/cash/transfer)"),
            ("source_system", "string", "Məlumatın gəldiyi sistem"),
        ),
    ),
    "loan_schedule": GoldTable(
        "loan_schedule",
        "Kreditlərin plan cədvəli — aylıq ödəniş məbləği = principal_due + interest_due",
        (
            ("schedule_id", "bigint", "Cədvəl sətrinin ID-si"),
            ("loan_id", "bigint", "Kreditin ID-si"),
            ("installment_no", "int", "Taksit nömrəsi (1..N)"),
            ("due_date", "date", "Planlaşdırılan ödəniş tarixi"),
            ("principal_due", "decimal(18,2)", "Plan əsas məbləğ"),
            ("interest_due", "decimal(18,2)", "Plan faiz məbləği"),
            ("paid_flag", "boolean", "Bu taksit ödənibmi?"),
        ),
    ),
    "card_transaction": GoldTable(
        "card_transaction",
        "Kartla edilən tranzaksiyalar",
        (
            ("txn_id", "bigint", "Tranzaksiyanın unikal ID-si"),
            ("customer_id", "bigint", "Müştəri ID-si"),
            (
                "card_pan_mask",
                "string",
                "Maskalanmış kart nömrəsi (xxxx-xxxx-xxxx-1234)",
            ),
            ("txn_amount", "decimal(18,2)", "Tranzaksiya məbləği"),
            ("txn_currency", "string", "Valyuta"),
            ("txn_type", "string", "Növ (purchase/refund/atm və s.)"),
            ("txn_ts", "timestamp", "Tranzaksiya vaxtı"),
            ("mcc_code", "string", "Merchant category code"),
        ),
    ),
}
GOLD_PROPERTIES = {"format-version": "2"}
SOURCE_TABLES = tuple(table.source for table in GOLD_TABLES.values())

# Foreign keys between the source tables, as (table, column, referenced table).
FOREIGN_KEYS = (
    ("customer_loan", "customer_id", "bank_customer"),
    ("card_transaction", "customer_id", "bank_customer"),
    ("payment", "loan_id", "customer_loan"),
    ("loan_schedule", "loan_id", "customer_loan"),
)


def provision_gold(
    spark: SparkSession,
    sources: Mapping[str, DataFrame],
    catalog: str,
    namespace: str,
    location: str,
    table_format: str = "parquet",
) -> DataFrame:
    """Fully refresh the five gold tables from ``sources`` and return the namespace's table listing."""
    tables = []
    for name, table in GOLD_TABLES.items():
        columns = [
            col(column).cast(data_type) for column, data_type, _ in table.columns
        ]
        comments = {column: comment for column, _, comment in table.columns}
        df = convert_ntz_to_timestamp(sources[table.source]).select(columns)
        tables.append(
            DocumentedTable(name, df, table.comment, comments, GOLD_PROPERTIES)
        )
    return publish_tables(spark, catalog, namespace, location, tables, table_format)
