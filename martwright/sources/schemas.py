"""Declared schemas of the source tables.

A ``*_snapshots`` table holds a full snapshot of its source for each ``snapshot_date``, with IDs
unique within each snapshot. ``order_id`` is unique in the headers and ``order_line_id`` in the
lines. No other constraints are assumed: any other column may contain nulls, duplicates or orphaned
references. The ``stored_*`` tables are a star schema written by a legacy loader, in which even the
keys may be null or duplicated.
"""

SOURCE_SCHEMAS = {
    "lookup_snapshots": """
        lookup_id bigint, snapshot_date date, lookup_kind string, lookup_name string,
        state_code string, formal_name string, parent_id bigint
    """,
    "partner_snapshots": """
        partner_id bigint, snapshot_date date, partner_kind string, partner_name string,
        category_id bigint, delivery_city_id bigint, postal_city_id bigint,
        phone_number string, fax_number string, website_url string
    """,
    "stock_item_snapshots": """
        stock_item_id bigint, snapshot_date date, stock_item_name string, colour_id bigint,
        brand string, item_size string, supplier_id bigint
    """,
    "people_snapshots": """
        person_id bigint, snapshot_date date, full_name string, preferred_name string,
        logon_name string, phone_number string, fax_number string, email_address string,
        is_salesperson boolean, age int
    """,
    "order_headers": """
        order_id bigint, customer_id bigint, salesperson_person_id bigint, order_date date,
        entered_at timestamp_ntz
    """,
    "order_lines": """
        order_line_id bigint, order_id bigint, stock_item_id bigint, quantity int,
        unit_price decimal(18,2), tax_rate decimal(18,3)
    """,
    "epidemic_deaths": """
        iso_code string, continent string, location_name string, report_date timestamp_ntz,
        population double, total_cases double, new_cases double, total_deaths string,
        new_deaths string
    """,
    "epidemic_vaccinations": """
        location_name string, report_date timestamp_ntz, new_vaccinations string
    """,
    "patient_records": """
        master_key string, id_organization bigint, id_person bigint,
        id_master_organization bigint, id_status int, psn_first string, psn_last string,
        psn_dob date, pcp_practice_name string, indexed_on date
    """,
    "patient_phones": """
        master_key string, phone string, phone_type string, date_updated timestamp_ntz
    """,
    "care_recommendations": """
        master_key string, prot_code string, recommendation string, evaluated_on date
    """,
    "employee_salaries": """
        employee_id bigint, job_title string, salary int
    """,
    "stored_dates": """
        date_key bigint, date_value date, year_number int, month_number int, day_number int,
        quarter_number int, start_of_month date, end_of_month date, month_name string,
        day_of_week_name string
    """,
    "stored_cities": """
        city_key bigint, city_name string, state_code string, state_name string,
        country_name string, country_formal_name string
    """,
    "stored_members": """
        member_key bigint, member_kind string, member_name string, start_date date, end_date date,
        category_name string, delivery_city_name string, delivery_state_code string,
        delivery_country_name string, postal_city_name string, postal_state_code string,
        postal_country_name string, product_colour string, product_brand string,
        product_size string, phone_number string, fax_number string, website_url string,
        preferred_name string, logon_name string, email_address string
    """,
    "stored_facts": """
        customer_key bigint, city_key bigint, product_key bigint, salesperson_key bigint,
        supplier_key bigint, date_key bigint, quantity int, unit_price decimal(18,2),
        tax_rate decimal(18,3), total_before_tax decimal(18,2), total_after_tax decimal(18,2)
    """,
}
