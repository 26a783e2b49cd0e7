"""Full registry downloads: ZIP archives with every field of the history, several of them stored as codes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeroledger.functions.fingerprints import content_fingerprint, format_list_cell
from aeroledger.functions.text import null_to_empty
from aeroledger.registry.records import (
    RECORD_KEY,
    get_content_columns,
    normalize_blanks,
)
from aeroledger.registry.volumes import VolumeLayout
from aeroledger.sources.registry import ZipMember

# Maps the source headers of each file in a download to output column names.
DOWNLOAD_LAYOUT = VolumeLayout(
    ZipMember(
        "MASTER.txt",
        {
            "N-NUMBER": "registration_number",
            "SERIAL NUMBER": "serial_number",
            "MODE S CODE": "transponder_code",
            "MODE S CODE HEX": "transponder_code_hex",
            "UNIQUE ID": "unique_regulatory_id",
            "YEAR MFR": "manufacturing_year",
            "STATUS CODE": "status",
            "TYPE AIRCRAFT": "aircraft_type_2",
            "TYPE ENGINE": "engine_type_2",
            "TYPE REGISTRANT": "registrant_type",
            "NAME": "registrant_name",
            "STREET": "registrant_street",
            "CITY": "registrant_city",
            "STATE": "registrant_state",
            "COUNTY": "registrant_county",
            "CERTIFICATION": "certification",
            "MFR MDL CODE": "model_code",
            "ENG MFR MDL": "engine_code",
        },
    ),
    ZipMember(
        "ACFTREF.txt",
        {
            "CODE": "code",
            "MFR": "manufacturer",
            "MODEL": "model",
            "TYPE-ACFT": "type",
            "NO-SEATS": "seats",
        },
    ),
    ZipMember(
        "ENGINE.txt",
        {"CODE": "code", "MFR": "manufacturer", "MODEL": "model", "TYPE": "type"},
    ),
)

# Maps each coded column to the code list used to decode it.
CODE_LISTS = {
    "status": "status",
    "aircraft_type_2": "airframe",
    "engine_type_2": "engine",
    "registrant_type": "registrant",
    "aircraft_type": "airframe",
    "engine_type": "engine",
}


def decode_coded_columns(records: DataFrame, codes: DataFrame) -> DataFrame:
    """Replace codes with the labels used in the history. Unknown codes are left unchanged.

    The first character of `certification` is the classification; each remaining character is an approved operation.
    """
    # The code lists are small reference data, so they fit in a single map value.
    code_labels = codes.groupBy(F.concat_ws(":", "code_list", "code").alias("key")).agg(
        F.max("label").alias("label")
    )
    code_labels = code_labels.select(
        F.map_from_entries(F.collect_list(F.struct("key", "label")))
    ).scalar()

    def decode(code_list: str, code: Column) -> Column:
        return F.ifnull(
            F.try_element_at("legend", F.concat(F.lit(f"{code_list}:"), code)), code
        )

    operations = F.regexp_extract_all(
        F.substr("certification", F.lit(2)), F.lit(r"\S"), 0
    )
    decoded = {
        name: decode(code_list, F.col(name)) for name, code_list in CODE_LISTS.items()
    } | {
        "certificate_classification": decode(
            "classification", F.substring("certification", 1, 1)
        ),
        "certificate_operations": F.when(
            F.col("certification") != "",
            format_list_cell(
                F.transform(operations, lambda code: decode("operation", code))
            ),
        ),
    }
    return normalize_blanks(
        records.withColumn("legend", code_labels)
        .withColumns(decoded)
        .drop("legend", "certification")
    )


def build_daily_snapshots(records: DataFrame) -> DataFrame:
    """Deduplicate by registration and download date, keeping the record whose `file_name` sorts last."""
    last_record = F.max_by(F.struct(*records.columns), "file_name").alias("record")
    return records.groupBy(*RECORD_KEY).agg(last_record).select("record.*")


def restore_missing_commas(snapshots: DataFrame, history: DataFrame) -> DataFrame:
    """Use the history's values for records that differ from it only in commas, which download fields cannot contain."""
    names = [name for name in get_content_columns(history) if name in snapshots.columns]
    columns = {name: null_to_empty(name).alias(name) for name in names}
    stripped = (
        col if name == "certificate_operations" else F.replace(col, F.lit(","))
        for name, col in columns.items()
    )
    join_key = content_fingerprint(F.array(*stripped)).alias("likeness")
    record = F.struct(*columns.values())
    history_lookup = history.groupBy(join_key).agg(
        F.max_by(record, "row_pos").alias("known")
    )
    joined = snapshots.select("*", join_key).join(history_lookup, "likeness", "left")
    return joined.select(
        "download_date", F.coalesce("known", record).alias("own")
    ).select("download_date", "own.*")
