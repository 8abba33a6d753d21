"""A small table of labelled URLs for the classifier of the URL filter.

The site names were written by hand, by topic: gambling, adult content, medicines sold
without prescription, advertising and tracking, and spam or fraud are blocked, ordinary
sites are allowed. All lie under domains reserved for examples, so no real site is judged.
Both kinds get the same subdomains, endings and pages, so only the names tell them apart.
"""

from __future__ import annotations

BLOCKED = """
casino-royal grand-casino casinobonus online-casino-club vegas-casino casino24 mega-casino live-casino-games
slots-heaven lucky-slots free-slots jackpot-city jackpotwin big-win-slots poker-stars-club pokerroom texas-poker
sports-bet bet-now betting-tips best-bets bet365days betzone football-betting live-bets roulette-king bingo-win
lotto-winner win-big-money gamble-online gambling-den blackjack-pro spin-and-win
porn-tube free-porn pornhd xxx-videos xxx-cams hot-sex sex-chat sexcams live-sex adult-dating adult-videos
adult-cams nude-girls naked-pics hot-milfs escort-girls erotic-chat fetish-club webcam-girls hentai-xxx
buy-pills pills-online diet-pills pillshop viagra-online buy-viagra cheap-viagra cialis-store cheap-meds
online-pharmacy-rx rx-pharmacy no-prescription-meds steroids-shop weight-loss-pills cheap-xanax tramadol-rx
ads-server ad-server adserve adclick click-ads popads popunder-ads banner-ads ads-network adtrack tracker-pixel
track-click tracking-pixel clicktrack user-tracking affiliate-track pixel-ads retarget-ads adsyndicate
spam-links link-farm seo-spam spamhost spam-mailer bulk-mail-spam content-farm free-backlinks cheap-traffic
get-rich-fast earn-money-fast easy-money free-iphone-win free-gift-cards claim-your-prize prize-winner
payday-loans fast-cash-loans cheap-loans crypto-doubler bitcoin-doubler replica-watches cheap-replica fake-rolex
warez-crack crack-keygen free-keygen serial-crack malware-download phishing-login verify-account-login
""".split()

ALLOWED = """
daily-news morning-post city-gazette evening-herald worldreport local-times weather-today radio-north science-daily
history-notes old-maps museum-guide art-gallery national-library city-archive open-books poetry-corner book-reviews
green-garden garden-journal plant-lovers bird-watching mountain-hikes river-walks travel-diary train-travel
island-guide hotel-lakeside cycling-club running-shoes football-club tennis-school chess-academy swimming-pool
soup-recipes bread-and-butter kitchen-stories slow-food wine-cellar coffee-house tea-room vegan-table
university-north college-physics math-lessons language-school primary-school student-union research-institute
theoretical-physics chemistry-lab biology-notes astronomy-club climate-data earth-observatory statistics-office
city-council tourist-office ministry-health public-transport fire-brigade police-station court-records parliament
children-hospital family-doctor dental-practice nursing-home health-advice red-cross first-aid animal-shelter
software-docs python-lessons code-review linux-users open-source data-tools web-standards network-notes
electronics-repair bike-workshop car-mechanics carpenter-shop furniture-store shoe-repair bookshop toy-store
hardware-store flower-shop bakery-corner farmers-market organic-farm cheap-flights discount-furniture free-software
music-teacher jazz-evening choir-rehearsal theatre-company film-festival photo-album dance-studio piano-lessons
thomas-miller anna-schmidt jean-dupont maria-lopez peter-hansen the-smiths our-family weather-station
tageszeitung nachrichten stadtbuecherei gartenfreunde wanderwege kochrezepte volkshochschule feuerwehr
journal-du-matin cuisine-facile bibliotheque randonnee ecole-primaire mairie-du-village
diario-local recetas-de-casa biblioteca-central escuela-norte ayuntamiento senderismo
lighthouse winter-sports summer-camp interior-design translation-office
quiet-street harbour-view old-harbour fishing-port sailing-school boat-builders shipyard-museum maritime-history
village-hall parish-church monastery-trail cathedral-choir town-festival street-market night-market flea-market
apple-orchard honey-farm cheese-dairy fish-recipes pasta-kitchen salad-days spice-route chocolate-makers
wool-and-yarn knitting-circle sewing-patterns quilt-makers pottery-class woodcraft stone-masons glass-works
puppet-theatre short-stories crossword-corner board-games-group model-trains stamp-collectors coin-collectors
hospital-trust medical-journal vaccination-info sleep-research nutrition-facts eye-clinic physio-centre maternity-ward
law-review tax-office notary-office tenants-association trade-union employment-agency pension-fund savings-bank
insurance-advice credit-union exchange-students evening-classes adult-education sex-education betty-cooks
solar-energy wind-power heat-pumps water-works recycling-centre forest-rangers nature-reserve wildlife-photos
river-fishing horse-riding dog-training cat-rescue beekeepers rabbit-breeders aquarium-notes butterfly-house
mountain-rescue ski-resort snow-report tide-tables sunrise-times road-conditions bus-timetable ferry-lines airport-info
compiler-notes database-guide unix-manual rust-users java-tutorial kernel-patches security-updates package-index
robotics-team engineering-news bridge-builders architects-guild city-planning land-registry census-results
philosophy-forum economics-blog political-science archaeology-today ancient-rome medieval-castles war-memorial
david-johnson sarah-williams oliver-brown emma-wilson lucas-martin sofia-garcia henrik-larsen ingrid-berg
parents-council kindergarten scouts-group youth-orchestra brass-band folk-songs guitar-chords record-store
home-brewing house-painters roof-repair plumbing-help garden-tools kitchen-planner window-makers moving-company
wedding-photos birthday-ideas gift-wrapping greeting-cards paper-crafts calligraphy typewriter-fans vintage-radios
basketball-league rugby-union handball-verein marathon-training yoga-mornings climbing-wall rowing-club golf-course
advent-calendar address-book adventure-park better-homes alphabet-school trackside-railway middlesex-county essex-history
""".split()

_BEFORE, _AFTER = ("", "www.", "m.", "blog."), (".example.com", ".example.net", ".example.org")
_PAGES = ("/", "/en/1204", "/de/77.html", "/fr/3518/", "/es/962", "/about", "/index.html", "/2021/05/story", "/category/7", "/contact.php")


def labelled_urls() -> list[tuple[str, float]]:
    """``(url, label)``, label 1 for block and 0 for allow; all URLs of a site follow one another."""
    out = []
    for names, label in ((BLOCKED, 1.0), (ALLOWED, 0.0)):
        for i, name in enumerate(names):
            out += [(f"http://{_BEFORE[(i + k) % 4]}{name}{_AFTER[k % 3]}{_PAGES[(3 * i + k) % 10]}", label) for k in range(6)]
    return out
