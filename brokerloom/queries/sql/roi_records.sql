-- Every monthly result record, typed, with the reason if it is skipped.
SELECT
    page_id,
    record_no,
    month_year AS month,
    {{whole_number: json_extract_string(record, '$.group_by.aff_id')}} AS affiliate_id,
    {{whole_number: json_extract_string(record, '$.hits')}} AS hits,
    {{whole_number: json_extract_string(record, '$.uniques')}} AS uniques,
    {{whole_number: json_extract_string(record, '$.installs')}} AS installs,
    {{whole_number: json_extract_string(record, '$.registrations')}} AS registrations,
    {{whole_number: json_extract_string(record, '$.ftd')}} AS ftd,
    {{number: replace(json_extract_string(record, '$.pnl.amount'), ',', '')}} AS pnl,
    {{number: replace(json_extract_string(record, '$.inout.amount'), ',', '')}} AS in_out,
    {{number: replace(json_extract_string(record, '$.our_profit.amount'), ',', '')}} AS our_profit,
    {{number: replace(json_extract_string(record, '$.aff_profit.amount'), ',', '')}} AS aff_profit,
    {{number: json_extract_string(record, '$.roi')}} AS roi,
    {{number: json_extract_string(record, '$.roas')}} AS roas,
    {{whole_number: json_extract_string(record, '$.clicks')}} AS clicks,
    {{whole_number: json_extract_string(record, '$.deposits_count')}} AS deposit_count,
    {{number: replace(json_extract_string(record, '$.deposits_amount.amount'), ',', '')}} AS deposit_sum,
    CASE WHEN record IS NULL THEN 'bad_record' WHEN list_bool_or(list_transform(
        json_extract_string(record, [
            '$.pnl.amount', '$.inout.amount', '$.our_profit.amount', '$.aff_profit.amount', '$.deposits_amount.amount'
        ]),
        lambda text: text IS NOT NULL AND {{number: replace(text, ',', '')}} IS NULL
    )) THEN 'bad_amount' END AS reason
FROM {{page_records: roi_pages}}
