WITH prices AS ({first_messages}), weather AS ({newest_readings})
{feature_columns}
