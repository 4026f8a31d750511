if(regexp_full_match(time_text,
        '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)'),
    make_timestamp(epoch_us(try_cast(time_text AS TIMESTAMPTZ))), NULL)
