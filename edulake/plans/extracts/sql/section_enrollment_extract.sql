SELECT
    id,
    if(termid > 0, 'termid=ge=2900;termid=lt=3000', 'termid=gt=-3000;termid=le=-2900') AS query_expression,
    studentid, sectionid, schoolid, termid, course_number, teacherid, dateenrolled, dateleft, origsectionid
FROM section_enrollments
WHERE termid BETWEEN 2900 AND 2999 OR termid BETWEEN -2999 AND -2900
