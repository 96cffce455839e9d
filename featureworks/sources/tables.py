"""Job input tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "user_logs": "date_time timestamp_ntz, user_id bigint, product string, user_action string",
    "ad_impressions": """
        session_id bigint, date_time timestamp_ntz, user_id bigint, product string, campaign_id bigint,
        webpage_id bigint, product_category_1 int, product_category_2 int, user_group_id int,
        gender string, age_level int, user_depth int, city_development_index int, var_1 int,
        is_click int""",
    "campaigns": """
        campaign_id bigint, communication_type string, topics string, total_links int,
        no_of_internal_links int, no_of_images int, no_of_sections int, subject string,
        email_body string, email_url string""",
    "loans": """
        loan_id bigint, disbursed_amount double, asset_cost double, ltv double, branch_id bigint,
        supplier_id bigint, manufacturer_id bigint, state_id bigint, pincode_id bigint,
        employee_id bigint, date_of_birth string, disbursal_date string, employment_type string,
        tax_id_flag int, voter_id_flag int, bureau_score int, bureau_grade string, accounts int,
        active_accounts int, overdue_accounts int, current_balance double, sanctioned_amount double,
        drawn_amount double, inquiries int, monthly_income double, emi double, existing_emi double,
        loan_default int""",
    "reservations": """
        reservation_id string, memberid string, resort_id string, booking_date string,
        checkin_date string, checkout_date string, channel_code int, main_product_code int,
        resort_region_code int, resort_type_code int, room_type_booked_code int,
        season_holidayed_code int, state_code_residence int, state_code_resort int,
        member_age_buckets string, roomnights int, total_pax int, amount_spent double""",
    "daily_cases": """
        application_date date, segment int, branch_id bigint, state_name string, case_count double""",
    "monthly_volumes": """
        agency string, sku string, year_month int, item_type string, item_fat_content string,
        item_weight double, item_visibility double, outlet_type string, outlet_size string,
        price double, net_price double, promotions double, avg_max_temp double, avg_population bigint,
        industry_volume bigint, volume double""",
    "chat_users": "node_id bigint, "
    + ", ".join(f"f{index} int" for index in range(1, 14)),
    "chat_pairs": "pair_id bigint, node1_id bigint, node2_id bigint, is_chat int",
    "policy_scores": """
        policy_id bigint, model_name string, fold int, renewal int, premium double, score double""",
    "word_tokens": """
        token_id bigint, doc_id bigint, sent_id bigint, word string, pos_label string,
        tag_label string""",
    "image_files": "image string, listed_in string, category int, file_bytes binary",
    "image_network": "network_id bigint, model_bytes binary",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "lineitem": """
        l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_quantity double,
        l_extendedprice double, l_discount double, l_tax double, l_returnflag string,
        l_linestatus string, l_shipdate timestamp_ntz""",
    "orders": """
        o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double,
        o_orderdate timestamp_ntz, o_orderpriority string""",
    "customer": "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string",
    "part": """
        p_partkey bigint, p_name string, p_brand string, p_type string, p_size int,
        p_retailprice double""",
    "supplier": "s_suppkey bigint, s_name string, s_nationkey int, s_acctbal double",
}


def table_path(input_dir: str, table_name: str) -> str:
    """Return a table's path, which is either a single Parquet file or a directory of them."""
    return f"{input_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, input_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema, which avoids opening files for schema inference."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(input_dir, table_name)
    )
