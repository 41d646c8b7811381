-- First recipe name and recipe count per cleaned tag.
with rt as (select recipe_id, recipe_name, lower(trim(replace(raw, '"', ''), ' ')) as recipe_tag
           from (select recipe_id, recipe_name, unnest(tag_list) as raw from recipe) t)
select recipe_tag, min(recipe_name) as suggested_recipe, count(distinct recipe_id) as recipes from rt group by recipe_tag
