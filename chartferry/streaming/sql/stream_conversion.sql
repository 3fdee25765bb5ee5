SELECT * FROM ${convert_optical_rx}
