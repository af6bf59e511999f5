-- Each stored product with the id that a full refresh gives the staged product equal to it.
SELECT p.id AS old_id, fresh.id AS new_id
FROM wh_product p
JOIN wh_supplier s ON s.id = p.supplier_id
JOIN ${plans/supplier_dimension} fs
    ON (fs.name, fs.contact, fs.email, fs.phone, fs.address, fs.city, fs.country)
        = (s.name, s.contact, s.email, s.phone, s.address, s.city, s.country)
JOIN ${plans/product_dimension} fresh
    ON fresh.supplier_id = fs.id
    AND (
        fresh.name, fresh.category, fresh.price, fresh.available_quantity, fresh.weight,
        fresh.color, fresh.size, fresh.brand, fresh.material, fresh.description, fresh.rating,
        fresh.reviews, fresh.release_date, fresh.expiry_date
    ) = (
        p.name, p.category, p.price, p.available_quantity, p.weight, p.color, p.size, p.brand,
        p.material, p.description, p.rating, p.reviews, p.release_date, p.expiry_date
    )
