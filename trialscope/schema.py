"""Table schemas and the closed code sets of the registry."""

from __future__ import annotations

from pyspark.sql import types as T

LOCATION = T.StructType(
    [
        T.StructField("facility", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)
INTERVENTION = T.StructType(
    [T.StructField("type", T.StringType()), T.StructField("name", T.StringType())]
)
OUTCOME = T.StructType(
    [T.StructField("measure", T.StringType()), T.StructField("time_frame", T.StringType())]
)

_S = T.StringType()
_L = T.LongType()
_B = T.BooleanType()
_AS = T.ArrayType(T.StringType())

# The flat, nested trials table: one row per loaded study.
TRIALS_SCHEMA = T.StructType(
    [
        T.StructField("nct_id", _S),
        T.StructField("brief_title", _S),
        T.StructField("official_title", _S),
        T.StructField("overall_status", _S),
        T.StructField("study_type", _S),
        T.StructField("phases", _AS),
        T.StructField("start_date", _S),
        T.StructField("primary_completion_date", _S),
        T.StructField("completion_date", _S),
        T.StructField("lead_sponsor", _S),
        T.StructField("lead_sponsor_class", _S),
        T.StructField("conditions", _AS),
        T.StructField("keywords", _AS),
        T.StructField("mesh_terms", _AS),
        T.StructField("intervention_types", _AS),
        T.StructField("interventions", T.ArrayType(INTERVENTION)),
        T.StructField("enrollment_count", _L),
        T.StructField("healthy_volunteers", _B),
        T.StructField("sex", _S),
        T.StructField("minimum_age_days", _L),
        T.StructField("maximum_age_days", _L),
        T.StructField("brief_summary", _S),
        T.StructField("eligibility_criteria", _S),
        T.StructField("inclusion_criteria", _S),
        T.StructField("exclusion_criteria", _S),
        T.StructField("locations", T.ArrayType(LOCATION)),
        T.StructField("secondary_outcomes", T.ArrayType(OUTCOME)),
        T.StructField("has_results", _B),
        T.StructField("retrieved_at", T.TimestampType()),
        T.StructField("trial", _S),
    ]
)
TRIALS_COLUMNS = [f.name for f in TRIALS_SCHEMA.fields]

# Columns shown in a search result list.
LIST_COLUMNS = [
    "nct_id",
    "brief_title",
    "overall_status",
    "study_type",
    "phases",
    "start_date",
    "primary_completion_date",
    "lead_sponsor",
    "conditions",
    "enrollment_count",
    "sex",
    "has_results",
    "locations",
]

# Landed registry page rows: one study document per row.
REGISTRY_STUDIES_SCHEMA = T.StructType(
    [
        T.StructField("run_id", _L),
        T.StructField("page_token", _S),
        T.StructField("next_page_token", _S),
        T.StructField("position", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("total_count", _L),
        T.StructField("body", _S),
    ]
)

VERDICT_RESPONSES_SCHEMA = T.StructType(
    [
        T.StructField("response_id", _L),
        T.StructField("patient_id", _L),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("sent_nct_ids", _AS),
        T.StructField("body", _S),
    ]
)

# The part of a registry study document that the flat table reads, as a
# variant-cast target (protocolSection).
PROTOCOL_DDL = (
    "struct<"
    "identificationModule:struct<nctId:string,briefTitle:string,officialTitle:string>,"
    "statusModule:struct<overallStatus:string,startDateStruct:struct<date:string>,"
    "primaryCompletionDateStruct:struct<date:string>,completionDateStruct:struct<date:string>>,"
    "designModule:struct<studyType:string,phases:array<string>,enrollmentInfo:struct<count:bigint>>,"
    "sponsorCollaboratorsModule:struct<leadSponsor:struct<name:string,class:string>>,"
    "conditionsModule:struct<conditions:array<string>,keywords:array<string>>,"
    "eligibilityModule:struct<healthyVolunteers:boolean,sex:string,minimumAge:string,"
    "maximumAge:string,eligibilityCriteria:string>,"
    "descriptionModule:struct<briefSummary:string>,"
    "armsInterventionsModule:struct<interventions:array<struct<type:string,name:string>>>,"
    "contactsLocationsModule:struct<locations:array<struct<facility:string,city:string,"
    "state:string,country:string,status:string>>>,"
    "outcomesModule:struct<secondaryOutcomes:array<struct<measure:string,timeFrame:string>>>"
    ">"
)

# Registry statuses in availability order: rank 1 is the most available.
AVAILABILITY_ORDER = [
    "RECRUITING",
    "NOT_YET_RECRUITING",
    "ENROLLING_BY_INVITATION",
    "ACTIVE_NOT_RECRUITING",
    "SUSPENDED",
    "UNKNOWN",
    "COMPLETED",
    "TERMINATED",
    "WITHDRAWN",
    "AVAILABLE",
    "NO_LONGER_AVAILABLE",
    "TEMPORARILY_NOT_AVAILABLE",
    "APPROVED_FOR_MARKETING",
    "WITHHELD",
]

# The drug-development ladder and the ordinal of each rung.
LADDER_PHASES = ["EARLY_PHASE1", "PHASE1", "PHASE2", "PHASE3", "PHASE4"]

# Columns a search request can sort by; anything else sorts by availability.
SORTABLE_COLUMNS = [
    "nct_id",
    "brief_title",
    "overall_status",
    "study_type",
    "start_date",
    "primary_completion_date",
    "lead_sponsor",
    "enrollment_count",
    "has_results",
    "availability",
]
