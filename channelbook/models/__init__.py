"""Statistical models for spend response, voucher code classification and repeat purchases."""
