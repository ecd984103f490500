"""Schema definitions for all input tables."""

SCHEMAS = {
    # Typed warehouse tables from the student information system.
    "schools": "schoolid bigint, school_name string, school_abbrev string",
    "terms": """
        dcid bigint, termid int, schoolid bigint, yearid int, abbreviation string,
        term_name string, firstday date, lastday date
    """,
    "attendance_code": """
        id bigint, schoolid bigint, yearid int, att_code string, description string,
        presence_status_cd string
    """,
    "students": """
        id bigint, student_number bigint, lastfirst string, home_room string, enroll_status int,
        grade_level int, schoolid bigint, person_id bigint, dob date, gender string,
        lunchstatus string, entrydate date, exitdate date, transfercomment string
    """,
    "membership": """
        studentid bigint, schoolid bigint, yearid int, calendardate date, studentmembership int,
        grade_level int, att_calccntpresentabsent double
    """,
    "attendance": """
        id bigint, schoolid bigint, yearid int, studentid bigint, attendance_codeid bigint,
        att_mode_code string, att_date date, ccid bigint, period_number int, att_comment string,
        synced_at timestamp
    """,
    "section_enrollments": """
        id bigint, studentid bigint, sectionid bigint, schoolid bigint, termid int,
        course_number string, teacherid bigint, dateenrolled date, dateleft date,
        origsectionid bigint
    """,
    "stored_grades": """
        dcid bigint, studentid bigint, sectionid bigint, schoolid bigint, termid int,
        storecode string, datestored date, course_number string, grade_level int, grade string,
        grade_percent double, gpa_points double, potentialcrhrs double, earnedcrhrs double,
        excludefromgpa int, comment_value string
    """,
    # Raw data from external services, stored exactly as received.
    "extract_pages": """
        district_id bigint, source_table string, query_expression string, run_at timestamp,
        page_number int, status_code int, body string
    """,
    "feed_payloads": """
        payload_id bigint, feed string, feed_date date, pulled_at timestamp, school_name string,
        body string
    """,
    "assessment_files": """
        district_id bigint, downloaded_at timestamp, file_name string, csv_text string
    """,
    "table_polls": """
        poll_id bigint, district_id bigint, table_id string, polled_at timestamp,
        last_modified_time bigint, service_up boolean
    """,
}
