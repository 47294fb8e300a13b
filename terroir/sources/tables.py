"""Input table schemas and readers. Each table is a `<name>.parquet` file or directory in one data directory."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "saved_pages": "object_key string, bucket_name string, body binary, saved_at timestamp",
    "proprietes": (
        "annonce_id string, titre string, prix double, surface double, pieces int, ville string, "
        "source string, code_commune string, taille_terrain double, prix_m2 double, "
        "created_at timestamp, updated_at timestamp"
    ),
    # The review jobs add the columns from `tokens` onward. They read as null for indexes that lack them.
    "review_store": (
        "comment_id string, idx string, author string, note_total double, notes map<string,int>, "
        "date date, text_fr string, likes int, dislikes int, top boolean, code_commune string, "
        "sentiment string, tokens array<string>, text_en string, sentiment_label string, "
        "sentiment_pos double, sentiment_neg double, source string, saved_at timestamp, review_no int"
    ),
    "maillage": "id string, code string, niveau string, libelle string, shape string, centre string",
    "reputations": (
        "code string, niveau string, annee string, indicateur string, unite_de_compte string, "
        "nombre bigint, taux_pour_mille double"
    ),
    "fonciers": (
        "code string, niveau string, date_mutation date, nature_mutation string, "
        "somme_valeur_fonciere decimal(18,2)"
    ),
    "valeurs_foncieres": (
        "id_mutation bigint, date_mutation date, nature_mutation string, valeur_fonciere decimal(18,2), "
        "code_commune string, nom_commune string, type_local string, surface_bati int, "
        "latitude double, longitude double, published_at timestamp"
    ),
    "taxe_fonciers": "code string, niveau string, exercice string, somme double",
    "equipements": "code_commune string, typequ string, longitude string, latitude string, nom string",
    "equipements_type": "cod_mod string, lib_mod string",
    "healthcare_csv": "record_no bigint, file_name string, record_text string",
    "villes": "line_no bigint, libelle string, url string, code string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding file reads for schema inference."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read a table as a file stream with its declared schema. A large backlog is split across micro-batches."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default, the file source skips files more than a week older than the newest one it has seen.
    reader = reader.option("maxFileAge", "36500d")
    # The file source requires a plain path to be a directory; a glob pattern can also match a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
