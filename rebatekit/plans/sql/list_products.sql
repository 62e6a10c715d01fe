-- The product catalogue.
SELECT product_id, product_name, nappi_code, price_excl_vat, is_brand_a, is_brand_b, basket FROM catalogue
